"""Text expressions: searchable event text, cleaning and vocabulary matching."""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept when cleaning event text: a-z, digits, white space and the hyphen.
# Everything else becomes one space; nothing is trimmed or collapsed.
TEXT_DISALLOWED = r"[^a-z0-9\s\-]"
# Repository names also keep the slash between owner and name.
REPO_DISALLOWED = r"[^a-z0-9\s\-/]"

# Longest vocabulary that is matched by one expression per term. Longer ones are
# matched by an automaton, whose time does not depend on the number of terms.
MOST_TERM_EXPRESSIONS = 200

# Event types whose payload text is searched, and which ingest keeps.
TRACKED_EVENT_TYPES = ("PushEvent", "CreateEvent", "PullRequestEvent", "WatchEvent")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(text: Column | str) -> Column:
    """Lower-case (full Unicode rules) and blank out characters outside a-z, 0-9,
    white space and hyphen, one space per character."""
    return F.regexp_replace(F.lower(_col(text)), TEXT_DISALLOWED, " ")


def clean_repo(repo: Column | str) -> Column:
    """As ``clean_text`` but the slash of ``owner/name`` is kept."""
    return F.regexp_replace(F.lower(_col(repo)), REPO_DISALLOWED, " ")


def combined_text(text_clean: Column | str, repo_clean: Column | str) -> Column:
    """Cleaned text, one space, cleaned repository name. A null text gives null,
    so a term in the repository name alone is not found for such an event."""
    return F.concat(_col(text_clean), F.lit(" "), _col(repo_clean))


def term_hits(combined: Column | str, terms: Sequence[str]) -> Column:
    """One slot per vocabulary term: the term if it occurs as a literal
    substring of ``combined``, else null. Plain ``instr`` tests that code
    generation handles, rather than a lambda over the vocabulary."""
    c = _col(combined)
    return F.array(*[F.when(F.instr(c, term) > 0, F.lit(term)) for term in terms])


def matched_terms(combined: Column | str, terms: Sequence[str]) -> Column:
    """The terms occurring as literal substrings of ``combined``, in vocabulary
    order, each at most once. A null text gives an empty array.

    The null slots are removed with ``array_except``, which keeps the order of
    first occurrence and avoids the lambda that ``array_compact`` expands to.
    """
    if not terms:
        return F.array().cast("array<string>")
    if len(terms) > MOST_TERM_EXPRESSIONS:
        return _terms_by_automaton(combined, terms)
    return F.array_except(term_hits(combined, terms), F.array(F.lit(None).cast("string")))


@lru_cache(maxsize=4)
def _automaton(terms: tuple[str, ...]) -> ahocorasick.Automaton:
    """Finds all terms in one pass over a text; kept by each worker process."""
    automaton = ahocorasick.Automaton()
    for place, term in enumerate(terms):
        if term:
            automaton.add_word(term, place)
    automaton.make_automaton()
    return automaton


def _terms_by_automaton(combined: Column | str, terms: Sequence[str]) -> Column:
    terms = tuple(dict.fromkeys(terms))
    everywhere = {place for place, term in enumerate(terms) if not term}

    @F.arrow_udf("array<string>")
    def find(texts: pa.Array) -> pa.Array:
        automaton, places, ends = _automaton(terms), [], [0]
        for text in texts.to_pylist():
            if text is not None:
                places += sorted(everywhere.union(place for _, place in automaton.iter(text)))
            ends.append(len(places))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(terms).take(pa.array(places, pa.int64())))

    return find(_col(combined))


def event_text(type_col: Column | str = "type", repo_col: Column | str = "repo",
               payload_col: Column | str = "payload") -> Column:
    """Searchable text of a raw event.

    Parts are the repository name, then by type: every commit message of a
    PushEvent in order, the description of a CreateEvent, the title and body
    of a PullRequestEvent, and nothing for any other type. Null and empty parts
    are skipped and the rest joined by one space; no part gives ``""``.
    """
    event_type = _col(type_col)
    repo = _col(repo_col)
    payload = _col(payload_col)
    by_type = (
        F.when(event_type == "PushEvent", payload["commits"]["message"])
        .when(event_type == "CreateEvent", F.array(payload["description"]))
        .when(event_type == "PullRequestEvent",
              F.array(payload["pull_request"]["title"], payload["pull_request"]["body"]))
    )
    parts = F.concat(F.array(repo["name"]),
                     F.coalesce(by_type, F.array().cast("array<string>")))
    # array_join skips null elements; empty strings are removed first.
    return F.array_join(F.array_remove(parts, ""), " ")
