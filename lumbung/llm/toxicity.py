"""Score texts for toxicity by their most insulting word.

A word is compared with known insults by a gapped string kernel: two words are
alike as far as they share subsequences of four letters, and letters skipped in
between weaken a match without undoing it. Punctuation inside a word is left
out. So "idi-ot" and "idxiot" still resemble "idiot".

A support vector machine over this kernel is trained on labelled documents. Only
the document has a label, so training and choosing each toxic document's worst
word take turns. The kernel is approximated by landmark words (Nystroem's
method). All landmarks then fold into one table of subsequence weights, which
makes scoring a few table look-ups per letter, whatever their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lumbung.llm.arrays import LOWER, NOT_SPACE, Block, blocks, find_words

SPAN = 6  # letters from the first to the last of a subsequence, at most
GAP_WEIGHT = 0.7  # for each skipped letter
TABLE_BITS = 17
SUBSEQUENCES = [(0, *rest) for rest in combinations(range(1, SPAN), 3)]

LANDMARKS = 128
TRAINING_TEXTS = 1200  # of each label, at most
TRAINING_CHARS = 6_000_000  # of the texts of each label together, about
ROUNDS = 3

_codes = np.random.default_rng(7).integers(0, 1 << TABLE_BITS, (4, 256), dtype=np.uint32)
_FOLDED = np.where(NOT_SPACE, LOWER, 0x20)
_FOLDED = np.where(np.array([33 <= b < 127 and not chr(b).isalnum() for b in range(256)]), 0, _FOLDED).astype(np.uint8)


@dataclass
class Letters:
    """The words of a block, each behind a start mark: codes, letters left in the word, and bounds."""

    codes: np.ndarray
    left: np.ndarray
    bounds: np.ndarray
    first: np.ndarray  # the first word of each text, and the number of words


def read_letters(block: Block) -> Letters:
    """Lower-cased words without punctuation."""
    folded = _FOLDED[block.data]
    kept = folded != 0
    places = np.concatenate(([0], np.cumsum(kept)))
    block = Block(block.first_row, block.end_row, folded[kept], places[block.offsets])
    words = find_words(block)
    sizes = words.ends - words.starts
    bounds = np.concatenate(([0], np.cumsum(sizes + 1)))
    text = np.ones(bounds[-1] + SPAN, dtype=np.uint8)
    inside = np.ones(bounds[-1], dtype=bool)
    inside[bounds[:-1]] = False
    text[: bounds[-1]][inside] = block.data[NOT_SPACE[block.data]]
    left = np.repeat(bounds[1:], sizes + 1) - np.arange(bounds[-1])
    return Letters(_codes[:, text], np.minimum(left, SPAN).astype(np.uint8), bounds, words.first)


def subsequences(letters: Letters) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each pattern of gaps: table places from every letter on, where they fit into the word, and their weight."""
    size = len(letters.left)
    a, b, c, d = letters.codes
    for _, i, j, k in SUBSEQUENCES:
        yield a[:size] ^ b[i : i + size] ^ c[j : j + size] ^ d[k : k + size], letters.left > k, GAP_WEIGHT ** (k - 3)


def word_scores(letters: Letters, table: np.ndarray) -> np.ndarray:
    """The kernel sum of each word with all that the table holds; long words count less."""
    if len(letters.bounds) < 2:
        return np.zeros(0, dtype=np.float32)
    total = np.zeros(len(letters.left), dtype=np.float32)
    for places, fits, weight in subsequences(letters):
        total += table[places] * fits * np.float32(weight)
    sizes = np.diff(letters.bounds)
    return np.add.reduceat(total, letters.bounds[:-1]) / np.sqrt(sizes, dtype=np.float32)


def _features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, table place, weight) of every subsequence of the words."""
    letters = read_letters(next(blocks(pa.array([" ".join(words)]), 1 << 40)))
    own = np.repeat(np.arange(len(words)), np.diff(letters.bounds))
    scale = 1 / np.sqrt(np.diff(letters.bounds))[own]
    parts = [(own[fits], places[fits], scale[fits] * weight) for places, fits, weight in subsequences(letters)]
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def _kernel(words: list[str], landmarks: np.ndarray) -> np.ndarray:
    """Kernel values of words (rows) with landmarks, given by their subsequence weights."""
    out = np.zeros((len(words), landmarks.shape[1]), dtype=np.float64)
    for begin in range(0, len(words), 200):
        own, places, weights = _features(words[begin : begin + 200])
        order = np.argsort(own, kind="stable")
        own, places, weights = own[order], places[order], weights[order]
        edges = np.flatnonzero(np.diff(own, prepend=-1))
        if len(edges):
            sums = np.add.reduceat(landmarks[places] * weights[:, None].astype(np.float32), edges)
            out[begin + own[edges]] = sums
    return out


def _train_svm(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 0.01) -> tuple[np.ndarray, float]:
    """Weights and offset of a linear machine with squared hinge loss, by Newton steps."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    ridge = np.full(len(w), penalty)
    ridge[-1] = 1e-6
    for _ in range(30):
        active = y * (x @ w) < 1
        xa, ca = x[active], weight[active]
        step = np.linalg.solve((xa * ca[:, None]).T @ xa + np.diag(ridge), xa.T @ (ca * y[active]))
        if np.allclose(step, w, atol=1e-6):
            break
        w = step
    return w[:-1], float(w[-1])


@dataclass
class ToxicityModel:
    """Subsequence weights, and the scale that turns a text's worst word into a score of 0 to 1."""

    table: np.ndarray
    threshold: float
    scale: float

    def score(self, column: pa.Array) -> np.ndarray:
        """A score for each text; 0 for texts without a word."""
        out = np.zeros(len(column))
        for block in blocks(column):
            letters = read_letters(block)
            scores = word_scores(letters, self.table)
            rows = np.flatnonzero(np.diff(letters.first))
            if len(rows):
                worst = np.maximum.reduceat(scores, letters.first[rows])
                out[block.first_row + rows] = 1 / (1 + np.exp(-np.clip((worst - self.threshold) * self.scale, -30, 30)))
        return out


def _words(text: str) -> set[str]:
    folded = text.translate({b: None if not _FOLDED[b] else chr(_FOLDED[b]) for b in range(128)})
    return set(folded.split())


def train(texts: list[str], toxic: list[int], seed: int = 0) -> ToxicityModel:
    """Fit a model to labelled texts. Without both labels, nothing is toxic."""
    owned = [sorted(_words(t or "")) for t in texts]
    toxic = np.array(toxic, dtype=bool)
    if toxic.all() or not toxic.any():
        return ToxicityModel(np.zeros(1 << TABLE_BITS, np.float32), 1.0, 8.0)
    random = np.random.default_rng(seed)
    count = {}
    for words, bad in zip(owned, toxic, strict=True):
        for word in words:
            count.setdefault(word, [0, 0])[int(bad)] += 1
    share = toxic.sum() / max(1, (~toxic).sum())
    strength = {w: bad / (1 + good * share * 4) for w, (good, bad) in count.items() if bad}
    worst = [max(words, key=strength.get) for words, bad in zip(owned, toxic, strict=True) if bad and words]
    clean = sorted(w for w, (good, _) in count.items() if good)
    some = [clean[i] for i in random.permutation(len(clean))[:12_000]]
    hard: list[str] = []
    for turn in range(ROUNDS):
        insults = sorted(set(worst), key=lambda w: (-count[w][1], w))
        insults = [w for w in insults if count[w][1] > 1 or turn] or insults
        insults = insults[:2000]
        marks = insults[: LANDMARKS * 3 // 4]
        marks = marks + some[: LANDMARKS - len(marks)]
        own, places, weights = _features(marks)
        landmarks = np.zeros((1 << TABLE_BITS, len(marks)), dtype=np.float32)
        np.add.at(landmarks, (places, own), weights)
        among = (landmarks.T @ landmarks).astype(np.float64)
        values, vectors = np.linalg.eigh(among)
        root = vectors / np.sqrt(np.maximum(values, 1e-6 * values.max()))
        others = some + hard
        x = _kernel(insults + others, landmarks) @ root
        y = np.concatenate((np.ones(len(insults)), -np.ones(len(others))))
        known = np.array([count[w][1] for w in insults], dtype=float)
        weight = np.concatenate((known / known.sum(), np.full(len(others), 1 / len(others)))) * 100
        w, offset = _train_svm(x, y, weight)
        table = landmarks @ (root @ w).astype(np.float32)
        everything = sorted(count)
        scores = np.concatenate(
            [word_scores(read_letters(next(blocks(pa.array([" ".join(everything[i : i + 10_000])]), 1 << 40))), table)
             for i in range(0, len(everything), 10_000)]
        )
        by_word = dict(zip(everything, scores.tolist(), strict=True))
        worst = [max(words, key=by_word.get) for words, bad in zip(owned, toxic, strict=True) if bad and words]
        hard = sorted((w for w in clean if by_word[w] + offset > -0.5), key=lambda w: -by_word[w])[:4000]
    top = np.array([max((by_word[w] for w in words), default=-10.0) for words in owned])
    order = np.argsort(-top)
    right = np.cumsum(np.where(toxic[order], 1, -1))
    best = int(np.argmax(right))
    below = top[order][best + 1] if best + 1 < len(top) else top[order][best] - 1
    return ToxicityModel(table, float(top[order][best] + 2 * below) / 3, 8.0)


def training_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, text, toxic) of a bounded, repeatable choice of labelled documents that are not held out.

    At most TRAINING_TEXTS of each label are taken, in the order of a hash of their
    ids, until their texts reach TRAINING_CHARS. Texts are whole and of any length.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").where(~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    mixed = F.xxhash64("doc_id")
    some = [known.where(F.col("toxic") == kind).orderBy(mixed, "doc_id").limit(TRAINING_TEXTS) for kind in (0, 1)]
    chosen = F.broadcast(some[0].unionByName(some[1]))
    texts = documents.select("doc_id", "text").join(chosen, "doc_id")
    earlier = Window.partitionBy("toxic").orderBy(mixed, "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.char_length("text")).over(earlier), F.lit(0))
    return texts.withColumn("before", before).where(F.col("before") < TRAINING_CHARS).select("doc_id", "text", "toxic")


def held_out(doc_id: Column) -> Column:
    """Marks the fifth of all documents whose labels are kept for evaluation."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model trained on ``documents`` (doc_id, text) with ``labels`` (doc_id, toxic 0 or 1)."""
    rows = training_texts(documents, labels).toPandas().sort_values(["doc_id", "text"], kind="stable")
    return train(rows["text"].tolist(), rows["toxic"].tolist())


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``documents`` (doc_id, text).

    The score lies between 0 and 1, and a text is predicted toxic from 0.5. The
    whole text counts, however long. Null, empty and wordless texts score 0.
    Repeated rows are scored each, and a null doc_id is kept.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(shared.value.score(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], names=["doc_id", "score"])

    scored = documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted)


def without_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``documents`` (text, ...) that the model does not call toxic."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    at = documents.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value.score(batch.column(at)) < 0.5))

    return documents.mapInArrow(clean, documents.schema)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity scores of a source folder's documents, learned from its labels."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    return score_documents(documents, fit(documents, spark.read.parquet(f"{source_dir}/labels.parquet")))
