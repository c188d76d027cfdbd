"""Quality classifier: boosted trees over statistics of whole documents.

The statistics describe form, not content: lengths, character classes and how much
of the text repeats.  Trees are fitted on a bounded sample of labelled texts; every
document is then scored in the task that reads it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibweave.llm.trees import BoostedTrees, fit_trees
from bibweave.llm.words import WordHasher, windows
from bibweave.session import ship_package

TRAINING_ROWS = 20_000

_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "stop": b".,;:?'\"()-",
    "shout": b"!",
    "mark": b"#*$%&|<>=+~^_\\/@[]{}`",
    "space": b" \t\r\x0b\x0c",
    "line": b"\n",
    "other": bytes(range(128, 256)),
}
_CLASS = np.full(256, len(_CLASSES))
for _i, _members in enumerate(_CLASSES.values()):
    _CLASS[np.frombuffer(_members, np.uint8)] = _i

STATISTICS = (
    "log_bytes", "log_words", *_CLASSES, "control",
    "word_length", "word_length_spread", "longest_word", "distinct_words", "commonest_word",
    "distinct_pairs", "distinct_windows", "distinct_lines", "words_per_line", "byte_entropy",
)

_WORDS = WordHasher()
_LINES = WordHasher(separators=b"\n\r")


def _shares(h: np.ndarray) -> tuple[float, float]:
    """Distinct values, and the rows of the commonest value, as shares of all rows."""
    if not len(h):
        return 1.0, 0.0
    counts = np.unique(h, return_counts=True)[1]
    return len(counts) / len(h), counts.max() / len(h)


def document_statistics(text: bytes) -> np.ndarray:
    """The values named by ``STATISTICS``; an empty text has defined ones too."""
    b = np.frombuffer(text, np.uint8)
    counts = np.bincount(b, minlength=256)
    n = max(len(b), 1)
    h, starts, ends = _WORDS.spans(text)
    length = (ends - starts) if len(h) else np.zeros(1)
    lines = _LINES.hashes(text)
    distinct, commonest = _shares(h)
    share = counts[counts > 0] / n
    return np.array(
        [
            np.log1p(len(b)),
            np.log1p(len(h)),
            *(np.bincount(_CLASS, counts, len(_CLASSES) + 1) / n),
            length.mean(),
            length.std(),
            np.log1p(length.max()),
            distinct,
            commonest,
            _shares(windows(h, 2))[0],
            _shares(windows(h, 8))[0],
            _shares(lines)[0],
            np.log1p(len(h) / max(len(lines), 1)),
            -(share * np.log(share)).sum(),
        ]
    )


def _table(texts: pa.Array) -> np.ndarray:
    found = [document_statistics(t or b"") for t in texts.cast(pa.binary()).to_pylist()]
    return np.array(found).reshape(-1, len(STATISTICS))


def fit_quality(labelled: DataFrame, **options: int) -> BoostedTrees:
    """Fit on ``labelled`` (text, label 0 or 1), a bounded sample: its statistics come to the driver."""
    ship_package(labelled.sparkSession)

    def statistics(batches):
        for batch in batches:
            rows = _table(batch.column(0))
            yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.list_(pa.float64())), batch.column(1)], names=["x", "label"])

    rows = labelled.select("text", F.col("label").cast("int")).mapInArrow(statistics, "x array<double>, label int").toPandas()
    rows = rows.sort_values("label", kind="stable") if len(rows) else rows
    x = np.array(rows["x"].tolist()).reshape(-1, len(STATISTICS))
    order = np.lexsort(x.T) if len(x) else []
    return fit_trees(x[order], rows["label"].to_numpy(float)[order], **options)


def quality_score(model: BoostedTrees) -> Callable[[Column | str], Column]:
    """A column function from text to the probability of label 1.  Null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(_table(texts)))

    return score
