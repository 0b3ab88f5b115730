"""Preparing text corpora for language-model training: one module per operator.

Every operator takes DataFrames and returns DataFrames; ``plans`` holds whole
jobs of the form ``job(spark, data_dir) -> DataFrame``. Nothing outside this
package imports it.
"""
