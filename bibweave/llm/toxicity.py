"""Toxicity classifier whose scores don't depend on which group a text mentions.

Features are words and word beginnings, chosen by how well they tell toxic from
other labelled texts, and count up to three times each.  Each labelled text that names a group is also read with the
group's name swapped for another's, and the fit penalises any change of score
between the two.  So a group's name alone can't make a text look toxic.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibweave.llm.words import WordHasher, mix
from bibweave.session import ship_package

TRAINING_ROWS = 12_000
FEATURES = 512
BEGINNINGS = (3, 4, 5)  # bytes of a word's beginning that make a feature of their own
BUCKETS = 1 << 20
TRAINING_TASKS = 8
MOST_COUNTED = 3  # occurrences of a feature in one text that add to its score



def _inflected(stems: str, endings: str) -> tuple[tuple[str, ...], ...]:
    """A row of the stems for each ending; ``-`` is none."""
    return tuple(tuple(stem + end.strip("-") for stem in stems.split()) for end in endings.split())


# Names of groups of people, in rows of terms that can stand for each other.
_ENGLISH = (
    ("women", "men"),
    ("woman", "man"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("immigrants", "refugees", "natives", "foreigners"),
    ("disabled", "deaf", "blind", "elderly", "young"),
)
_GERMAN = (
    ("frauen", "männer"),
    ("frau", "mann"),
    ("männern", "frauen"),
    ("muslime", "christen", "juden", "buddhisten", "atheisten"),
    ("muslimen", "christen"),
    ("moslem", "jude", "katholik"),
    *_inflected("muslim christ jüd buddhist atheist", "in innen"),
    *_inflected("muslimisch christlich jüdisch hinduistisch buddhistisch atheistisch", "- e en er es em"),
    *_inflected("homosexuell bisexuell heterosexuell lesbisch schwul", "- e en er es em"),
    ("lesben", "schwule"),
    *_inflected("schwarz weiß asiatisch afrikanisch europäisch arabisch türkisch", "- e en er es em"),
    ("einwanderer", "flüchtlinge", "einheimische", "ausländer", "migranten"),
    ("einwanderern", "flüchtlingen", "einheimischen", "ausländern"),
    *_inflected("behindert gehörlos blind jung", "- e en er es em"),
)
_FRENCH = (
    ("femmes", "hommes"),
    ("femme", "homme"),
    *_inflected("musulman chrétien juif hindou bouddhiste athée", "- s"),
    *_inflected("musulmane chrétienne juive hindoue", "- s"),
    *_inflected("homosexuel hétérosexuel bisexuel", "- s"),
    *_inflected("lesbienne hétérosexuelle", "- s"),
    ("gays", "lesbiennes"),
    *_inflected("transgenre cisgenre", "- s"),
    *_inflected("noir blanc asiatique africain européen arabe", "- s"),
    *_inflected("noire blanche africaine européenne", "- s"),
    *_inflected("immigré réfugié autochtone étranger migrant", "- s"),
    *_inflected("immigrée réfugiée étrangère migrante", "- s"),
    *_inflected("handicapé sourd aveugle âgé jeune", "- s"),
    *_inflected("handicapée sourde âgée", "- s"),
)
_SPANISH = (
    ("mujeres", "hombres"),
    ("mujer", "hombre"),
    ("musulmanes", "hindúes", "budistas"),
    ("musulmán", "hindú", "budista"),
    *_inflected("musulmana cristiana judía atea", "- s"),
    *_inflected("cristiano judío ateo", "- s"),
    *_inflected("homosexual heterosexual bisexual", "- es"),
    ("lesbiana", "heterosexual"),
    ("lesbianas", "heterosexuales"),
    *_inflected("transgénero cisgénero", "- s"),
    *_inflected("negr blanc asiátic african europe latinoamerican gitan", "o a os as"),
    *_inflected("inmigrante migrante", "- s"),
    *_inflected("refugiad nativ extranjer", "o a os as"),
    *_inflected("discapacitad sord cieg ancian", "o a os as"),
    ("jóvenes", "mayores"),
    ("joven", "mayor"),
)
IDENTITY_TERMS = _ENGLISH + _SPANISH + _FRENCH + _GERMAN

# Everything in ASCII but letters ends a word; bytes of other scripts belong to words.
_NOT_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())
_LETTERS = WordHasher(separators=_NOT_LETTERS, lower=True)


class Swap:
    """Replace each identity term of a text by the next one of its row, the first row that has it."""

    def __init__(self, rows: tuple[tuple[str, ...], ...] = IDENTITY_TERMS):
        self.next = {}
        for row in rows:
            for a, b in zip(row, row[1:] + row[:1], strict=True):
                # Lower case in bytes leaves capitals with accents as they are.
                for written in (a, a.capitalize(), a.upper()):
                    self.next.setdefault(written.encode().lower(), b.encode())
        # Terms are matched by their first letter, then the rest: most words begin like few of them.
        rest = {}
        for term in sorted(self.next, key=len, reverse=True):
            rest.setdefault(term[:1], []).append(re.escape(term[1:]))
        terms = b"|".join(re.escape(first) + b"(?:" + b"|".join(ends) + b")" for first, ends in rest.items())
        self.pattern = re.compile(rb"(?<![a-zA-Z\x80-\xff])(" + terms + rb")(?![a-zA-Z\x80-\xff])", re.IGNORECASE)

    def __call__(self, text: bytes) -> bytes:
        return self.pattern.sub(lambda m: self.next[m[1].lower()], text)


def word_features(text: bytes) -> np.ndarray:
    """Hashes of the text's words and of their beginnings, in no set order."""
    h, starts, ends = _LETTERS.spans(text)
    parts = [h]
    lowered = np.frombuffer(text.lower(), np.uint8)
    for size in BEGINNINGS:
        first = starts[ends - starts > size]
        if len(first):
            code = np.zeros(len(first), np.uint64)
            for k in range(size):
                code = (code << np.uint64(8)) | lowered[first + k].astype(np.uint64)
            parts.append(mix(code + np.uint64(size << 56)))
    return np.concatenate(parts)


def _counted(features: np.ndarray) -> np.ndarray:
    """The features sorted, each as often as it occurs, up to ``MOST_COUNTED`` times."""
    distinct, n = np.unique(features, return_counts=True)
    return np.repeat(distinct, np.minimum(n, MOST_COUNTED))


@dataclass
class ToxicityModel:
    features: np.ndarray  # sorted hashes
    weights: np.ndarray
    base: float

    def positions(self, found: np.ndarray) -> np.ndarray:
        """Where the known ones among the found features stand in the model, repeats included."""
        if not len(self.features) or not len(found):
            return np.empty(0, np.int64)
        at = np.minimum(np.searchsorted(self.features, found), len(self.features) - 1)
        return at[self.features[at] == found]

    def probability(self, text: bytes) -> float:
        return 1 / (1 + np.exp(-np.clip(self.base + self.weights[self.positions(_counted(word_features(text)))].sum(), -30, 30)))


def _evidence(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """How surely a feature goes with either label (the G statistic of its 2 x 2 table)."""
    total, n = toxic + clean, n_toxic + n_clean
    cells = [(toxic, n_toxic * total), (clean, n_clean * total), (n_toxic - toxic, n_toxic * (n - total)), (n_clean - clean, n_clean * (n - total))]
    return 2 * sum(seen * np.log(np.maximum(seen, 1e-9) * n / np.maximum(expected, 1e-9)) for seen, expected in cells)


def _promising_buckets(labelled: DataFrame, keep: int) -> np.ndarray:
    """The ``keep`` buckets of feature hashes that tell the labels apart best."""

    def count(batches):
        seen, rows = np.zeros((2, BUCKETS), np.int32), np.zeros(2, np.int64)
        for batch in batches:
            for text, label in zip(batch.column(0).cast(pa.binary()).to_pylist(), batch.column(1).to_pylist(), strict=True):
                seen[label, np.unique(word_features(text or b"") % np.uint64(BUCKETS)).astype(np.int64)] += 1
                rows[label] += 1
        yield pa.RecordBatch.from_arrays([pa.array([seen.tobytes()]), pa.array([rows.tobytes()])], names=["seen", "rows"])

    seen, rows = np.zeros((2, BUCKETS), np.int64), np.zeros(2, np.int64)
    for part in labelled.repartition(TRAINING_TASKS).mapInArrow(count, "seen binary, rows binary").toLocalIterator():
        seen += np.frombuffer(part["seen"], np.int32).reshape(2, BUCKETS)
        rows += np.frombuffer(part["rows"], np.int64)
    evidence = _evidence(seen[1], seen[0], rows[1], rows[0])
    evidence[seen.sum(0) < 2] = 0
    best = np.argsort(-evidence, kind="stable")[:keep]
    return np.sort(best[evidence[best] > 0])


def _newton(x: np.ndarray, y: np.ndarray, change: np.ndarray, l2: float, fairness: float) -> np.ndarray:
    """Logistic weights, the last one the base, that also keep ``change @ w`` small."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    penalty = l2 * np.eye(x.shape[1])
    penalty[-1, -1] = 1e-3
    penalty[:-1, :-1] += fairness * change.T @ change
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit_toxicity(
    labelled: DataFrame,
    features: int = FEATURES,
    l2: float = 0.1,
    fairness: float = 10.0,
    identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Fit on ``labelled`` (text, label 0 or 1), a bounded sample.

    ``fairness`` weighs the squared change of the score under a swap of identity
    terms.  Without labelled texts, every text scores one half.
    """
    ship_package(labelled.sparkSession)
    labelled = labelled.select("text", F.col("label").cast("int"))
    buckets, swap = _promising_buckets(labelled, 4 * features), Swap(identity_terms)
    chosen = np.zeros(BUCKETS, bool)
    chosen[buckets] = True

    def select(text: bytes) -> bytes:
        found = _counted(word_features(text))
        return found[chosen[(found % np.uint64(BUCKETS)).astype(np.int64)]].tobytes()

    def read(batches):
        for batch in batches:
            texts = [t or b"" for t in batch.column(0).cast(pa.binary()).to_pylist()]
            other = [swap(t) for t in texts]
            swapped = [select(o) if o != t.lower() and o != t else None for t, o in zip(texts, other, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array([select(t) for t in texts]), pa.array(swapped, pa.binary()), batch.column(1)], names=["x", "swapped", "label"])

    rows = labelled.mapInArrow(read, "x binary, swapped binary, label int").toPandas()
    y = rows["label"].to_numpy(float)
    if not len(rows):
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), 0.0)
    hashes = [np.frombuffer(x, np.uint64) for x in rows["x"]]
    distinct = [np.unique(h) for h in hashes]
    known, at = np.unique(np.concatenate(distinct), return_inverse=True)
    label = np.repeat(y, [len(h) for h in distinct])
    toxic, total = np.bincount(at, label, len(known)), np.bincount(at, minlength=len(known))
    evidence = np.where(total > 1, _evidence(toxic, total - toxic, y.sum(), len(y) - y.sum()), 0)
    best = np.argsort(-evidence, kind="stable")[:features]
    model = ToxicityModel(np.sort(known[best[evidence[best] > 0]]), np.empty(0), 0.0)

    def matrix(found: list[np.ndarray]) -> np.ndarray:
        x = np.zeros((len(found), len(model.features)), np.float32)
        for row, h in zip(x, found, strict=True):
            np.add.at(row, model.positions(h), 1)
        return x

    x = matrix(hashes)
    pairs = [i for i, s in enumerate(rows["swapped"]) if s is not None]
    change = x[pairs] - matrix([np.frombuffer(rows["swapped"][i], np.uint64) for i in pairs])
    w = _newton(x, y, change.astype(float), l2, fairness)
    return ToxicityModel(model.features, w[:-1], float(w[-1]))


def toxicity_score(model: ToxicityModel) -> Callable[[Column | str], Column]:
    """A column function from text to the probability that it is toxic.  Null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.probability(t or b"") for t in texts.cast(pa.binary()).to_pylist()], pa.float64())

    return score
