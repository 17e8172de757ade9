"""Licence wording inside texts, found with a suffix automaton.

One automaton holds every licence template, word by word.  Reading a text
through it yields, for each word, the longest run of words ending there
that some template contains.  Long runs that stand close together in the text
and follow one another in a template are chained, so a licence with changed names or
missing sentences is still recognised by the share of it that is there.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.licence_texts import PHRASES, TEMPLATES
from tillwatch.llm.words import split_words

#: Fewest words of a run that takes part in a chain.
LEAST_RUN = 5
#: Most words of the text between two chained runs; of the template, any number may be missing there.
MOST_GAP = 15
#: Share of a template that must be covered for its label to count.
LEAST_COVER = 0.6

_SPAN = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("cover", pa.float64())])
#: What is found in a text.
FOUND = pa.struct([
    ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("base_labels", pa.list_(pa.string())), ("labels", pa.list_(pa.string())), ("score", pa.float64()),
    ("spans", pa.list_(_SPAN)),
])


@dataclass
class State:
    """Runs of words that occur at the same places; ``longest`` is the length of the longest one."""

    longest: int
    next: dict[int, int] = field(default_factory=dict)
    suffix: int = -1
    #: For each template that has the run, the place after its first occurrence.
    ends: dict[int, int] = field(default_factory=dict)
    #: Phrases that end wherever this state is reached, this state's own first if it is one.
    phrases: tuple[int, ...] = ()


class LicenceAutomaton:
    """Generalised suffix automaton over the words of phrases and templates."""

    def __init__(self, phrases: Mapping[str, str], templates: Sequence[tuple[str, str]]):
        texts = [*[(label, phrase) for phrase, label in phrases.items()], *templates]
        found = [split_words(text).hashes for _, text in texts]
        self.phrase_count = len(phrases)
        self.labels = [label for label, _ in texts]
        self.sizes = [len(f) for f in found]
        self.vocabulary = np.unique(np.concatenate(found))
        self.states = [State(0)]
        for number, hashes in enumerate(found):
            at = 0
            for place, word in enumerate(np.searchsorted(self.vocabulary, hashes).tolist(), 1):
                at = self._extend(at, word)
                self.states[at].ends.setdefault(number, place)
        for state in sorted(self.states[1:], key=lambda s: -s.longest):
            for number, place in state.ends.items():
                ends = self.states[state.suffix].ends
                ends[number] = min(place, ends.get(number, place))
        for state in sorted(self.states[1:], key=lambda s: s.longest):
            # A phrase is a text of its own, so no word precedes it everywhere: it is its state's longest run.
            own = [n for n in range(self.phrase_count) if state.ends.get(n) == self.sizes[n] == state.longest]
            state.phrases = (*own, *self.states[state.suffix].phrases)

    def _extend(self, last: int, word: int) -> int:
        """Add ``word`` after the text read so far, which ends in state ``last``; returns its new state."""
        states = self.states
        if word in states[last].next:
            known = states[last].next[word]
            if states[known].longest == states[last].longest + 1:
                return known
            return self._split(last, word, known)
        new = len(states)
        states.append(State(states[last].longest + 1))
        at = last
        while at >= 0 and word not in states[at].next:
            states[at].next[word] = new
            at = states[at].suffix
        if at < 0:
            states[new].suffix = 0
        else:
            known = states[at].next[word]
            exact = states[known].longest == states[at].longest + 1
            states[new].suffix = known if exact else self._split(at, word, known)
        return new

    def _split(self, at: int, word: int, known: int) -> int:
        """Give the shorter runs of ``known``, which follow state ``at``, a state of their own."""
        states = self.states
        copy = len(states)
        old = states[known]
        states.append(State(states[at].longest + 1, dict(old.next), old.suffix, dict(old.ends)))
        old.suffix = copy
        while at >= 0 and states[at].next.get(word) == known:
            states[at].next[word] = copy
            at = states[at].suffix
        return copy

    def matching(self, hashes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(place after the word, state, length of the longest known run ending there), for runs of two words or more."""
        at = np.searchsorted(self.vocabulary, hashes).clip(max=len(self.vocabulary) - 1)
        edges = np.flatnonzero(np.diff(self.vocabulary[at] == hashes, prepend=False, append=False))
        for start, stop in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            if stop - start < 2:
                continue
            state = length = 0
            for place, word in enumerate(at[start:stop].tolist(), start + 1):
                while word not in self.states[state].next and state:
                    state = self.states[state].suffix
                    length = self.states[state].longest
                state = self.states[state].next[word]
                length += 1
                if length > 1:
                    yield place, state, length

    def scan(self, text: str | None) -> dict:
        """Phrases and covered template spans of one text."""
        hashes = split_words(text).hashes
        places: list[tuple[int, int]] = []
        runs: list[tuple[int, int, int]] = []
        for place, state, length in self.matching(hashes) if len(hashes) > 1 else ():
            places += [(place - self.sizes[n], n) for n in self.states[state].phrases if self.sizes[n] <= length]
            if length >= LEAST_RUN:
                if runs and runs[-1][0] == place - 1 and runs[-1][2] == length - 1:
                    runs.pop()
                runs.append((place, state, length))
        spans = self._chain(runs)
        starts = [p for p, _ in places]
        base = {self.labels[n] for _, n in places}
        return {
            "n_words": len(hashes), "n_base": len(places),
            "first_word": min(starts, default=None), "last_word": max(starts, default=None),
            "base_labels": sorted(base), "labels": sorted(base | {s["label"] for s in spans}),
            "score": 1.0 if base else max((s["cover"] for s in spans), default=0.0), "spans": spans,
        }

    def _chain(self, runs: list[tuple[int, int, int]]) -> list[dict]:
        """Runs that go forward together in text and template, as spans covering enough of the template."""
        chains: dict[int, list[dict]] = {}
        for place, state, length in runs:
            for number, end in self.states[state].ends.items():
                if number < self.phrase_count:
                    continue
                own = chains.setdefault(number, [])
                chain = {"start": place - length, "end": place, "upto": end, "covered": length}
                for last in reversed(own):
                    if place - length - last["end"] > MOST_GAP:
                        break
                    covered = last["covered"] + min(length, end - last["upto"], place - last["end"])
                    if end > last["upto"] and covered > chain["covered"]:
                        chain |= {"start": last["start"], "covered": covered}
                own.append(chain)
        spans = []
        for number, own in chains.items():
            # Of the chains with the same start, the one that covers most.
            best: dict[int, dict] = {}
            for chain in own:
                if chain["covered"] > best.get(chain["start"], {"covered": 0})["covered"]:
                    best[chain["start"]] = chain
            spans += [
                {"label": self.labels[number], "start": c["start"], "end": c["end"], "cover": c["covered"] / self.sizes[number]}
                for c in best.values() if c["covered"] >= LEAST_COVER * self.sizes[number]
            ]
        return sorted(spans, key=lambda s: (s["start"], s["end"], s["label"]))


def licence_column(text: Column, phrases: Mapping[str, str] = PHRASES, templates: Sequence[tuple[str, str]] = TEMPLATES) -> Column:
    """Struct with what ``scan_licences`` returns, for a text column."""
    automaton = LicenceAutomaton(phrases, templates)

    @F.arrow_udf(
        "n_words long, n_base long, first_word long, last_word long, base_labels array<string>, labels array<string>, "
        "score double, spans array<struct<label:string,start:long,end:long,cover:double>>"
    )
    def run(texts: pa.Array) -> pa.Array:
        return pa.array((automaton.scan(t.as_py()) for t in texts), FOUND)

    return run(text)


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence wording in every row of ``docs``: ``id_col`` and

    ``n_words``; ``n_base`` places of phrases that name a licence, with
    the first and last word where one starts (from 0, null if none) and
    ``base_labels``; ``labels``, which adds those of recognised licence
    texts; ``score``, the largest share of a phrase or template found; and
    ``spans``, where in the text licence texts stand.  Null and empty
    texts have no words.  Other columns are ignored.
    """
    found = docs.select(docs[id_col].alias("id"), licence_column(docs[text_col]).alias("found"))
    return found.select(F.col("id").alias(id_col), "found.*")


def licensed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and texts in all ``documents``."""
    found = scan_licences(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})
