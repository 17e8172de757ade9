"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over all their words.  Words that set toxic
examples apart weigh more than others, or a few insults would drown in a
long text; beginnings of words that do so are terms too, since abuse is
inflected.  The nearest examples by cosine are found exactly with a block-max
inverted index: examples lie in blocks, each common term knows its largest
weight in each block, and blocks that cannot beat the neighbours found so
far are skipped.  Neighbours vote with a power of their similarity, each
for as many labelled texts as it stands for in the sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.sampling import labelled_sample
from tillwatch.llm.small_side import small_side
from tillwatch.llm.words import split_words
from tillwatch.session import materialize

#: Labelled examples of each kind that are learned from.
EXAMPLES_PER_LABEL = 3000
#: Most different terms of an example.  With 12 bytes a term this bounds what reaches the driver, 1.4 GB if all were that long.
MOST_TERMS = 20_000
#: Odd factors, each of which makes another hash function out of one.
LIKENESS_TURNS = (1, 0x2545F4914F6CDD1D, 0x5851F42D4C957F2D, 0x369DEA0F31A53F85)
#: Least log-likelihood ratio of a telling term; below it, chance explains a lean among a million terms.
LEAST_RATIO = 12.0
#: How many times more common a telling term must be among toxic examples than among others.
LEAST_LEAN = 10
#: How many times more a telling term weighs than another one of the same rarity.
TELLING = 50.0
#: Lengths in bytes of the word beginnings that count as terms.
BEGINNINGS = (4, 5, 6)
NEIGHBOURS = 15
BLOCK = 32
#: Terms in at least this share of the examples have block maxima; the few places of rarer ones are all read.
COMMON = 0.05
#: Power of the similarity in a vote: one copy of the text counts more than many texts that are a little like it.
SHARPNESS = 4
#: Weight of the vote for the base rate, against votes of at most one each.
PRIOR_VOTES = 0.01
SEED = 23


def _hashes(text: str | None) -> list[np.ndarray]:
    """Hashes of the text's words, which are even, and of their beginnings of each length, which are odd."""
    words = split_words(text)
    return [words.hashes.view(np.int64) & ~1, *(words.beginnings(n).view(np.int64) | 1 for n in BEGINNINGS)]


def text_terms(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the text's distinct words and beginnings of words, and how often each occurs."""
    return np.unique(np.concatenate(_hashes(text)), return_counts=True)


class ExampleIndex:
    """Labelled examples as unit TF-IDF vectors, in an inverted index with block maxima."""

    def __init__(self, examples: list[tuple]):
        """``examples`` are (id, label, stands for, distinct term hashes, counts)."""
        labels = np.array([e[1] for e in examples], np.int64)
        owner = np.repeat(np.arange(len(examples), dtype=np.int32), [len(e[3]) for e in examples])
        hashes = np.concatenate([e[3] for e in examples] or [np.empty(0, np.int64)])
        counts = np.concatenate([e[4] for e in examples] or [np.empty(0, np.int32)])
        self.terms, term = np.unique(hashes, return_inverse=True)
        toxic = np.bincount(term[labels[owner] == 1], minlength=len(self.terms))
        having = np.bincount(term, minlength=len(self.terms))
        telling = _telling(having - toxic, toxic, int((labels == 0).sum()), int((labels == 1).sum()))
        # Every word is a term, and so are the beginnings that tell something.
        kept = telling | (self.terms & 1 == 0)
        used = kept[term]
        owner, term, counts = owner[used], (np.cumsum(kept) - 1)[term[used]], counts[used]
        self.terms, having, telling = self.terms[kept], having[kept], telling[kept]
        self.beginnings = np.zeros(1 << 16, bool)
        self.beginnings[self.terms[self.terms & 1 == 1] >> 1 & 0xFFFF] = True
        self.idf = (np.log((1 + len(examples)) / (1 + having)) + 1e-3) * np.where(telling, TELLING, 1.0)
        stands_for = np.array([e[2] for e in examples], np.float64)
        plain = np.bincount(owner[telling[term]], minlength=len(examples)) == 0
        self.base_rate = float(stands_for[plain] @ labels[plain]) / max(1.0, float(stands_for[plain].sum()))

        weight = (1 + np.log(counts)) * self.idf[term]
        weight /= np.sqrt(np.bincount(owner, weight**2, minlength=len(examples)))[owner]
        often = having >= max(1, COMMON * len(examples))
        # Examples with the same strongest common term share a block, which keeps the block maxima tight.
        strongest = np.full(len(examples), -1)
        order = np.lexsort((weight, owner))
        order = order[often[term[order]]]
        strongest[owner[order]] = term[order]
        ranked = sorted(range(len(examples)), key=lambda i: (int(strongest[i]), str(examples[i][0])))
        self.ids = [examples[i][0] for i in ranked]
        self.labels, self.stands_for = labels[ranked].astype(np.float64), stands_for[ranked]
        place = np.empty(len(examples), np.int64)
        place[ranked] = np.arange(len(examples))
        order = np.lexsort((place[owner], term))
        self.owner, self.weight = place[owner][order].astype(np.int32), weight[order].astype(np.float32)
        self.offsets = np.append(0, np.cumsum(having))
        self.blocks = -(-len(examples) // BLOCK)

        #: Row of each common term in the table of their weights, -1 for rare terms.
        self.row = np.where(often, np.cumsum(often) - 1, -1).astype(np.int32)
        self.common = np.zeros((int(often.sum()), self.blocks * BLOCK), np.float32)
        rows = self.row[term[order]]
        self.common[rows[rows >= 0], self.owner[rows >= 0]] = self.weight[rows >= 0]
        self.maxima = self.common.reshape(len(self.common), self.blocks, BLOCK).max(axis=2)

    def _weigh(self, positions: np.ndarray, counts: np.ndarray) -> np.ndarray:
        weights = (1 + np.log(counts)) * self.idf[positions]
        return (weights / np.linalg.norm(weights)).astype(np.float32)

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the text's known terms and their counts."""
        words, *beginnings = _hashes(text)
        known = [h[self.beginnings[h >> 1 & 0xFFFF]] for h in beginnings]
        hashes, counts = np.unique(np.concatenate([words, *known]), return_counts=True)
        if not len(self.terms) or not len(hashes):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        at = np.searchsorted(self.terms, hashes).clip(max=len(self.terms) - 1)
        known = self.terms[at] == hashes
        return at[known], counts[known]

    def _rare_part(self, positions: np.ndarray, query: np.ndarray) -> np.ndarray:
        """What these terms add to the cosine with each example."""
        starts, sizes = self.offsets[positions], self.offsets[positions + 1] - self.offsets[positions]
        ends = np.cumsum(sizes)
        postings = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)
        parts = self.weight[postings] * np.repeat(query, sizes)
        return np.bincount(self.owner[postings], parts, minlength=self.blocks * BLOCK).reshape(-1, BLOCK)

    def nearest(self, positions: np.ndarray, counts: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of highest cosine above zero, and the cosines; exact, ties by position."""
        if not len(positions) or not self.blocks:
            return np.empty(0, np.int64), np.empty(0)
        query, rows = self._weigh(positions, counts), self.row[positions]
        cosines = self._rare_part(positions[rows < 0], query[rows < 0])
        query, rows = query[rows >= 0], rows[rows >= 0]
        bounds = cosines.max(axis=1) + query @ self.maxima[rows]
        order = np.argsort(-bounds, kind="stable")
        # The most promising blocks set the mark that the others have to reach.
        first = -(-2 * k // BLOCK)
        best, found = self._best(order[:first], cosines, rows, query, k)
        mark = found[-1] - 1e-5 if len(found) == k else 0.0
        if len(rest := order[first:][bounds[order[first:]] > mark]):
            best, found = self._best(np.append(order[:first], rest), cosines, rows, query, k)
        return best, found

    def _best(self, blocks: np.ndarray, cosines: np.ndarray, rows: np.ndarray, query: np.ndarray, k: int) -> tuple:
        """The ``k`` best examples of some blocks, given what rare terms add and the weights of common ones."""
        if len(blocks) * 2 > self.blocks:  # Whole rows are faster to copy than many pieces.
            common = (query @ self.common[rows]).reshape(-1, BLOCK)[blocks]
        else:
            shaped = self.common.reshape(len(self.common), self.blocks, BLOCK)
            common = np.tensordot(query, shaped[rows[:, None], blocks], 1)
        total = (cosines[blocks] + common).ravel()
        places = (blocks[:, None] * BLOCK + np.arange(BLOCK)).ravel()
        hits = np.flatnonzero(total > 0)
        if len(hits) > k:
            hits = hits[total[hits] >= np.partition(total[hits], -k)[-k] - 1e-6]
        order = hits[np.lexsort((places[hits], -np.round(total[hits], 6)))][:k]
        return places[order], total[order]

    def judge(self, text: str | None) -> tuple[float, list]:
        """Toxicity from 0 to 1, and the ids of the nearest examples as evidence."""
        near, cosines = self.nearest(*self.vector(text))
        votes = cosines**SHARPNESS * self.stands_for[near]
        toxic = float(votes @ self.labels[near]) + PRIOR_VOTES * self.base_rate
        return min(1.0, toxic / (float(votes.sum()) + PRIOR_VOTES)), [self.ids[i] for i in near[:3]]


def _telling(in_clean: np.ndarray, in_toxic: np.ndarray, clean: int, toxic: int) -> np.ndarray:
    """Which terms are tied to toxic examples, given how many examples of each kind have them."""
    if not toxic:
        return np.zeros(len(in_toxic), bool)
    part = lambda n, size: n * np.log(np.maximum(n, 1) * (clean + toxic) / ((in_clean + in_toxic) * max(1, size)))
    leans = in_toxic * clean > in_clean * toxic * LEAST_LEAN
    return leans & (in_toxic >= 3) & (part(in_toxic, toxic) + part(in_clean, clean) >= LEAST_RATIO)


def _likeness(text: Column) -> Column:
    """Smallest hashes of five words in a row, under several hash functions: only near copies agree on all of them."""

    @F.arrow_udf("string")
    def run(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts:
            words = split_words(text.as_py())
            hashes = words.shingles(min(5, len(words))) if len(words) else np.zeros(1, np.int64)
            found.append(",".join(str((hashes * turn).min()) for turn in LIKENESS_TURNS))
        return pa.array(found, pa.string())

    return run(text)


def fit_examples(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    per_label: int = EXAMPLES_PER_LABEL,
    most_terms: int = MOST_TERMS,
) -> ExampleIndex:
    """Index texts of ``docs`` that ``labels`` marks 0 or 1 in ``label_col``, about ``per_label`` of each.

    ``labels`` names documents by ``id_col``; it is sampled before texts
    are looked up, so that only the examples' texts move.  Near copies with the
    same label become one example that stands for all of them, or the words
    they share would look telling.  The index holds every term of every
    example in memory, so examples with more than ``most_terms`` different
    terms are not learned from.  Rows that repeat an id count each time, and
    without labelled texts the index is empty.
    """
    known = labels.select(labels[id_col].alias("id"), labels[label_col].cast("int").alias("toxic"))
    picked = small_side(materialize(labelled_sample(known.where("toxic in (0, 1)"), "toxic", per_label, SEED)))
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    sample = texts.join(picked, "id").select("id", "text", "toxic", "stands_for")
    one = F.min(F.struct("id", "text")).alias("one")
    alike = sample.groupBy("toxic", _likeness(F.col("text")).alias("likeness")).agg(one, F.sum("stands_for").alias("stands_for"))
    sample = alike.select("one.*", "toxic", "stands_for")
    id_type = sample.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_terms(t.as_py()) for t in batch.column("text")]
            short = [i for i, (terms, _) in enumerate(found) if len(terms) <= most_terms]
            found = [found[i] for i in short]
            columns = [batch.column(c).take(pa.array(short, pa.int64())) for c in names[:3]]
            columns += [pa.array([f[i].astype(t).tobytes() for f in found], pa.binary()) for i, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays(columns, names)

    names, types = ["id", "toxic", "stands_for", "terms", "counts"], (np.int64, np.int32)
    schema = f"id {id_type}, toxic int, stands_for double, terms binary, counts binary"
    found = sample.select("id", "text", "toxic", "stands_for").mapInArrow(run, schema).collect()
    return ExampleIndex([(*r[:3], *(np.frombuffer(x, t) for x, t in zip(r[3:], types, strict=True))) for r in found])


def toxicity_column(text: Column, index: ExampleIndex) -> Column:
    """Struct of ``score`` and ``evidence`` (ids of the nearest examples, as strings) for a text column."""

    @F.arrow_udf("score double, evidence array<string>")
    def run(texts: pa.Array) -> pa.Array:
        scores, evidence = zip(*(index.judge(t.as_py()) for t in texts), strict=True) if len(texts) else ((), ())
        named = [[str(i) for i in ids] for ids in evidence]
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(named, pa.list_(pa.string()))], ["score", "evidence"])

    return run(text)


def score_toxicity(docs: DataFrame, index: ExampleIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``score`` (0 to 1), ``predicted`` and ``evidence`` for every row of ``docs``.

    A text with no term in common with a toxic example, an empty or null
    one included, gets the base rate of labelled texts of that kind.  With
    an index of no toxic examples every score is 0.  Other columns are
    ignored.
    """
    found = docs.select(docs[id_col].alias("id"), toxicity_column(docs[text_col], index).alias("found"))
    return found.select(
        F.col("id").alias(id_col), "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.evidence"
    )


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents is never learned from, so that accuracy can be measured on it."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from the ``labels`` that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    known = labels.where(~held_out(F.col("doc_id")))
    found = score_toxicity(docs, fit_examples(docs, known))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted", "evidence")
