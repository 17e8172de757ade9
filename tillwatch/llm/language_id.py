"""Language identification with a small convolutional network over bytes.

The network looks at windows of 256 bytes: filters two, three and four
bytes wide, the strongest response of each in the window, and a softmax
over the languages.  It is trained in numpy on labelled texts and applied
to every window of a text; the windows' votes are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.sampling import labelled_sample

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
#: Training texts per language, and windows taken from each.
TEXTS_PER_LANGUAGE = 1500
WINDOWS_PER_TEXT = 2
UNKNOWN = "und"
#: Texts that are judged together.
BATCH = 64
SEED = 11


def has_letter(text: str | None) -> bool:
    """Whether any character of the text is a letter of some script."""
    return text is not None and any(map(str.isalpha, text))


def windows_of(text: str) -> np.ndarray:
    """The text's UTF-8 bytes, A-Z lower-cased, in rows of WINDOW; the last row is filled with zeros."""
    data = text.encode(errors="replace").lower()
    data += bytes(-len(data) % WINDOW)
    return np.frombuffer(data, np.uint8).reshape(-1, WINDOW)


@dataclass
class ByteNetwork:
    """Filter tables per width (byte offset, byte value, filter), their biases, and the softmax layer."""

    languages: list[str]
    tables: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def responses(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """For each width, every filter's response at every place of every window."""
        for width, table in zip(WIDTHS, self.tables, strict=True):
            places = WINDOW - width + 1
            total = table[0].take(windows[:, :places], axis=0)
            for j in range(1, width):
                total += table[j].take(windows[:, j:j + places], axis=0)
            yield total

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = np.maximum(pooled + self.bias, 0) @ self.out + self.out_bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray, batch: int = 128) -> np.ndarray:
        """One row of language probabilities per window."""
        parts = [
            self._softmax(np.concatenate([r.max(axis=1) for r in self.responses(windows[i:i + batch])], axis=1))
            for i in range(0, len(windows), batch)
        ]
        return np.concatenate(parts) if parts else np.empty((0, len(self.languages)), np.float32)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and probability per text, the mean over its windows weighted by their bytes."""
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        usable = [i for i, t in enumerate(texts) if has_letter(t)] if self.languages else []
        if not usable:
            return names, scores
        windows = [windows_of(texts[i]) for i in usable]
        starts = np.cumsum([0] + [len(w) for w in windows[:-1]])
        joined = np.concatenate(windows)
        odds = self.probabilities(joined) * np.count_nonzero(joined, axis=1)[:, None]
        for i, row in zip(usable, np.add.reduceat(odds, starts, axis=0), strict=True):
            names[i] = self.languages[int(row.argmax())]
            scores[i] = min(1.0, float(row.max() / row.sum()))
        return names, scores


def train_network(
    windows: np.ndarray, labels: list[str], epochs: int = 12, batch: int = 64, rate: float = 0.01
) -> ByteNetwork:
    """Fit the network to labelled windows with Adam; the same input gives the same network."""
    rng = np.random.default_rng(SEED)
    languages = sorted(set(labels))
    truth = np.searchsorted(languages, labels) if languages else np.empty(0, np.int64)
    count = FILTERS * len(WIDTHS)
    tables = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    net = ByteNetwork(
        languages, tables, np.zeros(count, np.float32),
        rng.normal(0, 0.1, (count, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32),
    )
    params = [*tables, net.bias, net.out, net.out_bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step = 0
    for _ in range(epochs if len(languages) > 1 else 0):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            x = windows[rows].copy()
            # Short texts must be recognised too: half of the windows end early.
            cut = rng.integers(16, 2 * WINDOW, len(rows))
            x[np.arange(WINDOW) >= cut[:, None]] = 0
            found = list(net.responses(x))
            places = [r.argmax(axis=1) for r in found]
            pooled = np.concatenate([r.max(axis=1) for r in found], axis=1)
            active = np.maximum(pooled + net.bias, 0)
            error = net._softmax(pooled)
            error[np.arange(len(rows)), truth[rows]] -= 1
            error /= len(rows)
            back = (error @ net.out.T) * (active > 0)
            grads = []
            for i, (width, place) in enumerate(zip(WIDTHS, places, strict=True)):
                grad = np.zeros_like(tables[i])
                part = back[:, i * FILTERS:(i + 1) * FILTERS]
                for j in range(width):
                    seen = np.take_along_axis(x, place + j, axis=1)
                    np.add.at(grad[j], (seen, np.arange(FILTERS)[None, :]), part)
                grads.append(grad)
            grads += [back.sum(axis=0), active.T @ error, error.sum(axis=0)]
            step += 1
            for p, g, (m, v) in zip(params, grads, moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def fit_languages(rows: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> ByteNetwork:
    """Train on ``rows`` (``id``, ``text``, ``lang``), at most about ``per_language`` texts of each language.

    Rows without a label or a letter are not used.  Without any usable
    row, the network knows no language and calls every text unknown.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, windows = [], []
            for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist(), strict=True):
                if has_letter(text.as_py()):
                    own = windows_of(text.as_py())
                    for i in sorted({0, len(own) // 2})[:WINDOWS_PER_TEXT]:
                        langs.append(lang)
                        windows.append(own[i].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(windows, pa.binary())], ["lang", "window"])

    sample = labelled_sample(rows, "lang", per_language, SEED).select("text", "lang")
    found = sorted((r["lang"], bytes(r["window"])) for r in sample.mapInArrow(cut, "lang string, window binary").collect())
    windows = np.frombuffer(b"".join(w for _, w in found), np.uint8).reshape(-1, WINDOW)
    return train_network(windows, [lang for lang, _ in found])


def language_column(text: Column, network: ByteNetwork) -> Column:
    """Struct of ``lang`` and ``score`` for a text column."""

    @F.arrow_udf("lang string, score double")
    def run(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for at in range(0, len(texts), BATCH):  # short texts share a batch
            found = network.predict(texts[at:at + BATCH].to_pylist())
            names += found[0]
            scores += found[1]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    # Else Spark runs the network anew for each use of the column, in a filter and a projection for instance.
    return run.asNondeterministic()(text)


def identify_languages(
    docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` (0 to 1) for every row of ``docs``, from its whole text.

    The network learns from ``training``, which has the same columns and
    the language in ``lang_col``.  Null texts and texts without a letter
    are ``und`` with score 0.  Other columns are ignored.
    """
    learned = training.select(
        training[id_col].alias("id"), training[text_col].alias("text"), training[lang_col].alias("lang")
    )
    network = fit_languages(learned)
    found = docs.select(docs[id_col].alias("id"), language_column(docs[text_col], network).alias("found"))
    return found.select(F.col("id").alias(id_col), F.col("found.lang").alias("lang_pred"), "found.score")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents is never learned from, so that accuracy can be measured on it."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of all ``documents``, learned from the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = identify_languages(docs, docs.where(~held_out(F.col("doc_id"))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
