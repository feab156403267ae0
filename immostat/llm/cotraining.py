"""A quality classifier from few labels by co-training on two views of a document.

One view is the text's content: how often each kind of three neighbouring characters and
each (hashed) word occurs, and in steps, which tell junk from clean text at any length, how
many characters of each kind and how many repetitions there are to a word. The other is the page's metadata: language, source and length.
Each view has a logistic model of its own, fitted to the labelled documents. Round by round,
each model then labels all other documents that it is sure of, for the other to learn from.
These are too many to be fetched: executors average those that the learning view itself
scores alike, and the few averages stand for them, whatever the size of the corpus. In the end a held-out
part of the true labels calibrates both scores and weighs them against each other, so a
view that knows nothing counts for nothing.

Toxicity is learned in the same way from labels of its own. A single word can decide it in
a long text, so there the text view also sees which telling words are present at all, and
which beginnings of words, since many forms share one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from immostat.llm.text import mix, ranges, seeded, slices, stored, utf8, word_table, words

METADATA = ("lang", "source", "n_chars")
MAX_LABELLED = 3000
ROUNDS = 2
#: A view is sure of a document if its logit is this far from that of the labels' share. All sure documents together weigh half as much as the labelled ones.
SURE, SURE_WEIGHT = 2.0, 0.5
#: Probability from which a document counts as toxic: to miss one costs more than to lose a clean one.
TOXIC_FROM = 0.25
#: Groups of sure documents by the learning view's own score, for each label.
GROUPS = 12

#: Kinds of characters: each string is one kind; 0 is white space but for line ends, 1 is everything beyond ASCII.
KINDS = ("\n", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".", ",", "'\"", "!?", "-_=", "|/\\", "#$%&*@^~+", "()[]{}<>", ":;`")
KIND_BITS, WORD_BITS = 4, 11
TRIPLES, WORDS = 1 << 3 * KIND_BITS, 1 << WORD_BITS
#: Steps of a number per word, one number for each kind of character and one for words that repeat the one before them.
STEPS = (1e-9, 0.02, 0.1, 0.3, 1, 3)
PER_WORD = (1 << KIND_BITS) + 1
#: The text view's features: character triples, words, whether a word repeats the one before it, and the steps.
FIRST_STEP = TRIPLES + WORDS + 2
FEATURES = FIRST_STEP + PER_WORD * (len(STEPS) + 1)
#: Counts are divided by this much more than the text has, so that very short texts say little.
SMOOTHING = 20
METADATA_SLOTS = 256
#: Telling words: how many at most, in how many documents at least, and by how many standard deviations their labels differ from the rest.
TELLING, TELLING_DOCS, TELLING_DEVIATIONS = 500, 5, 5
#: So many bytes make the beginning of a word.
BEGINNING = 6
PLAIN_WORDS = word_table(bytes(k for k in range(128) if not chr(k).isalnum()))
#: Shares are divided by so many times their spread and steps by a constant: steps hold for texts of any length, so they count for more.
SPREADS, STEP_SCALE = 3, 0.3


def _kind_table() -> np.ndarray:
    table = np.zeros(256, np.int32)
    table[128:] = 1
    for kind, characters in enumerate(KINDS, 2):
        table[list(characters.encode())] = kind
    return table


KIND_OF = _kind_table()


def _content(data: np.ndarray, offsets: np.ndarray) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """The text view's features in order, and where each text's begin (total last): triples, words, repetitions; then each text's steps."""
    kinds = KIND_OF[data]
    triples = (kinds[:-2] << 2 * KIND_BITS | kinds[1:-1] << KIND_BITS | kinds[2:]) if len(data) > 2 else kinds[:0]
    hashes, first, _ = words(data, offsets)
    repeats = np.zeros(len(hashes), np.int32)
    repeats[1:] = hashes[1:] == hashes[:-1]
    repeats[first[:-1][first[:-1] < len(repeats)]] = 0
    n_texts, n_kinds = len(offsets) - 1, PER_WORD - 1
    counts = np.zeros((n_texts, PER_WORD))
    counts[:, :-1] = np.bincount(np.repeat(np.arange(n_texts) * n_kinds, np.diff(offsets)) + kinds, minlength=n_texts * n_kinds).reshape(n_texts, n_kinds)
    counts[:, -1] = np.diff(np.concatenate([[0], np.cumsum(repeats)])[first])
    steps = np.digitize(counts / np.maximum(np.diff(first), 1)[:, None], STEPS)
    steps += FIRST_STEP + np.arange(PER_WORD) * (len(STEPS) + 1)
    frequencies = [
        (triples, np.minimum(offsets, len(triples))),
        ((hashes >> np.uint64(64 - WORD_BITS)).astype(np.int32) + TRIPLES, first),
        (repeats + TRIPLES + WORDS, first),
    ]
    return frequencies, steps


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, of their beginnings, and the first word of each text (total last)."""
    hashes, first, starts = words(data, offsets, PLAIN_WORDS)
    text_ends, inside, beginnings = np.repeat(offsets[1:], np.diff(first)), np.ones(len(starts), bool), np.zeros(len(starts), np.uint64)
    for k, factor in enumerate(seeded(BEGINNING, 31)):
        code = PLAIN_WORDS[data[np.minimum(starts + k, len(data) - 1)]] if len(starts) else beginnings
        inside &= (starts + k < text_ends) & (code != 0)
        beginnings += np.where(inside, code * factor, np.uint64(0))
    return hashes, mix(beginnings), first


def _telling_words(texts: DataFrame, text_column: str) -> np.ndarray:
    """Sorted hashes of the words and beginnings whose presence goes most clearly with one of the labels in ``_label``."""

    def word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            hashes, beginnings, first = _terms(*utf8(batch.column(text_column)))
            own = [np.unique([hashes[a:b], beginnings[a:b]]) for a, b in zip(first[:-1], first[1:])]
            labels = np.repeat(batch.column("_label").to_numpy(), [len(found) for found in own])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(own).view(np.int64)), pa.array(labels)], ["word", "label"])

    known = texts.where("_label >= 0")
    share = known.agg(F.avg("_label")).first()[0]
    if not share or share == 1:
        return np.zeros(0, np.uint64)
    counts = known.select(text_column, "_label").mapInArrow(word_batches, "word long, label int").groupBy("word").agg(F.count("label").alias("n"), F.sum("label").alias("good"))
    deviations = F.abs(F.col("good") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    found = counts.where((F.col("n") >= TELLING_DOCS) & (deviations >= TELLING_DEVIATIONS)).orderBy(deviations.desc(), "word").limit(TELLING)
    return np.sort(found.select("word").toPandas()["word"].to_numpy(np.int64).view(np.uint64))


def _present(terms: tuple[np.ndarray, np.ndarray, np.ndarray], telling: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which texts have which telling words, from their ``_terms``: numbers of both, each pair once, in order."""
    if not len(telling):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    found, first = [], terms[-1]
    for hashes in terms[:-1]:
        place = np.minimum(np.searchsorted(telling, hashes), len(telling) - 1)
        hit = np.flatnonzero(telling[place] == hashes)
        found.append((np.searchsorted(first, hit, side="right") - 1) * len(telling) + place[hit])
    return np.divmod(np.unique(np.concatenate(found)), len(telling))


def _metadata(batch: pa.RecordBatch, columns: tuple[str, ...]) -> np.ndarray:
    """One hashed slot per metadata column: a text by its value, a number by its order of magnitude; NULL has its own."""
    slots = np.zeros((batch.num_rows, len(columns)), np.int64)
    for k, name in enumerate(columns):
        column = batch.column(name)
        if pa.types.is_integer(column.type) or pa.types.is_floating(column.type):
            values = np.nan_to_num(column.cast(pa.float64()).fill_null(-1).to_numpy(zero_copy_only=False), nan=-1.0)
            values = np.array([f"{v:.0f}" for v in np.where(values < 0, -1, 2 * np.log2(1 + np.maximum(values, 0)))])
        else:
            values = column.cast(pa.string()).fill_null("\0").to_pylist()
        slots[:, k] = [zlib.crc32(f"{name}={v}".encode()) % METADATA_SLOTS for v in values]
    return slots


def _fit(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 150, weight: np.ndarray | None = None) -> np.ndarray:
    """Weights (bias last) of a logistic model by accelerated gradient descent; ``weight`` is that of each row."""
    weight = np.ones(len(y)) if weight is None else weight
    x, weight = x.astype(np.float32, copy=False), (weight / weight.sum()).astype(np.float32)
    w, ahead, momentum = np.zeros(x.shape[1] + 1, np.float32), np.zeros(x.shape[1] + 1, np.float32), 1.0
    rate = np.float32(4 / (_largest_eigenvalue(x, weight) + 1 + penalty))
    for _ in range(steps):
        error = weight * (_probability(x @ ahead[:-1] + ahead[-1]) - y).astype(np.float32)
        gradient = np.append(error @ x + np.float32(penalty) * ahead[:-1], error.sum())
        new = ahead - rate * gradient
        faster = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        ahead, w, momentum = new + np.float32((momentum - 1) / faster) * (new - w), new, faster
    return w


def _largest_eigenvalue(x: np.ndarray, weight: np.ndarray) -> float:
    """Of the weighted x'x, by power iteration, with a margin: it bounds the step that is safe."""
    v = np.ones(x.shape[1], np.float32)
    for _ in range(12):
        v = (weight * (x @ (v / (np.linalg.norm(v) + 1e-12)))) @ x
    return 1.2 * float(np.linalg.norm(v))


def _probability(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -50, 50)))


class _Features:
    """What models see of a batch of documents. Several models share it, so it is found once."""

    def __init__(self, batch: pa.RecordBatch, text_column: str, columns: tuple[str, ...], by_word: bool):
        data, offsets = utf8(batch.column(text_column))
        self.n_rows = batch.num_rows
        self.frequencies, self.steps = _content(data, offsets)
        self.terms = _terms(data, offsets) if by_word else None
        self.metadata = _metadata(batch, columns)


@dataclass
class CoTrainedModel:
    """Weights of both views, on relative frequencies, and of the calibrated combination."""

    content: np.ndarray
    content_bias: float
    metadata: np.ndarray
    metadata_bias: float
    mixture: np.ndarray
    metadata_columns: tuple[str, ...]
    telling: np.ndarray
    usual: float

    def logits(self, seen: _Features) -> tuple[np.ndarray, np.ndarray]:
        """The scores of both views before calibration."""
        content = self.content_bias + self.content[seen.steps].sum(axis=1)
        for features, starts in seen.frequencies:
            sums = np.concatenate([[0], np.cumsum(self.content[features])])
            content += (sums[starts[1:]] - sums[starts[:-1]]) / (np.diff(starts) + SMOOTHING)
        text, word = _present(seen.terms, self.telling)
        content += np.bincount(text, self.content[FEATURES + word], minlength=seen.n_rows)
        return content, self.metadata[seen.metadata].sum(axis=1) + self.metadata_bias

    def probabilities(self, seen: _Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The scores of both views and of their combination, between 0 and 1."""
        content, metadata = self.logits(seen)
        both = np.stack([content, metadata], axis=1) @ self.mixture[:2] + self.mixture[2]
        return _probability(content), _probability(metadata), _probability(both)


def _labelled(docs: DataFrame, labels: DataFrame, id_column: str, label_column: str, max_labelled: int) -> DataFrame:
    """Ids and labels of up to ``max_labelled`` documents, chosen by a hash of their id."""
    known = labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull()).select(id_column, F.col(label_column).cast("int").alias("_label"))
    chosen = docs.select(id_column).join(known, id_column).orderBy(F.xxhash64(id_column, F.lit("sample")), id_column).limit(max_labelled)
    return stored(docs.sparkSession, chosen.dropDuplicates([id_column]), "labelled")


def _examples(docs: DataFrame, labelled: DataFrame, id_column: str, columns: tuple[str, ...], text_column: str, by_word: bool) -> tuple:
    """Content features, metadata slots and labels of the labelled documents, and the telling words."""
    texts = docs.select(id_column, text_column, *columns).join(F.broadcast(labelled), id_column).dropDuplicates([id_column])
    telling = _telling_words(texts, text_column) if by_word else np.zeros(0, np.uint64)

    def feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            found, steps = _content(*utf8(batch.column(text_column)))
            text, word = _present(_terms(*utf8(batch.column(text_column))) if len(telling) else None, telling)
            rows = []
            for row in range(batch.num_rows):
                present = np.concatenate([steps[row], FEATURES + word[text == row]])
                used, shares = [present.astype(np.uint16)], [np.ones(len(present), np.float32)]
                for features, starts in found:
                    own = features[starts[row] : starts[row + 1]]
                    ids, counts = np.unique(own, return_counts=True)
                    used.append(ids.astype(np.uint16))
                    shares.append((counts / (len(own) + SMOOTHING)).astype(np.float32))
                rows.append((np.concatenate(used).tobytes(), np.concatenate(shares).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.binary()), pa.array([slots.tobytes() for slots in _metadata(batch, columns).astype(np.uint16)], pa.binary()), batch.column("_label")],
                ["used", "shares", "metadata", "label"],
            )

    rows = texts.mapInArrow(feature_batches, "used binary, shares binary, metadata binary, label int").toPandas()
    content = np.zeros((len(rows), FEATURES + len(telling)), np.float32)
    metadata = np.zeros((len(rows), METADATA_SLOTS), np.float32)
    for k, (used, shares, slots) in enumerate(zip(rows["used"], rows["shares"], rows["metadata"])):
        content[k, np.frombuffer(used, np.uint16)] = np.frombuffer(shares, np.float32)
        np.add.at(metadata[k], np.frombuffer(slots, np.uint16), 1)
    return content, metadata, rows["label"].to_numpy(np.int64), telling


def _groups(teacher: np.ndarray, own: np.ndarray) -> np.ndarray:
    """The group of each document that the teaching view is sure of, by its label and the learning view's own score; else -1."""
    place = np.clip(np.floor(own) + GROUPS // 2, 0, GROUPS - 1).astype(np.int64)
    return np.where(np.abs(teacher) >= SURE, place + GROUPS * (teacher > 0), -1)


def _sure_sums(seen: _Features, model: CoTrainedModel) -> tuple[np.ndarray, np.ndarray]:
    """Feature sums of the documents that one view is sure of, for the other to learn from: (group, feature), their number last."""
    content, metadata = model.logits(seen)
    n_features = len(model.content)
    sums = np.zeros((2 * GROUPS, n_features + 1))
    group = _groups(metadata - model.usual, content)
    sure = np.flatnonzero(group >= 0)

    def add(text: np.ndarray, feature: np.ndarray, share: np.ndarray | None = None) -> None:
        sums.ravel()[:] += np.bincount(group[text] * (n_features + 1) + feature, share, sums.size)

    for features, starts in seen.frequencies:
        counts = np.diff(starts)[sure]
        add(np.repeat(sure, counts), features[ranges(starts[sure], counts)], np.repeat(1 / (counts + SMOOTHING), counts))
    add(np.repeat(sure, seen.steps.shape[1]), seen.steps[sure].ravel())
    text, word = _present(seen.terms, model.telling)
    add(text[group[text] >= 0], FEATURES + word[group[text] >= 0])
    add(sure, np.full(len(sure), n_features))

    by_metadata = np.zeros((2 * GROUPS, METADATA_SLOTS + 1))
    group = _groups(content - model.usual, metadata)
    sure = np.flatnonzero(group >= 0)
    np.add.at(by_metadata, (group[sure][:, None], seen.metadata[sure]), 1)
    np.add.at(by_metadata, (group[sure], METADATA_SLOTS), 1)
    return sums, by_metadata


def _sure_examples(docs: DataFrame, models: list[CoTrainedModel], text_column: str) -> list[tuple[np.ndarray, np.ndarray]]:
    """``_sure_sums`` of all documents, for each model. Every task adds up its own, and few tasks add up theirs."""
    shared, columns = docs.sparkSession.sparkContext.broadcast(models), models[0].metadata_columns

    def packed(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([v.tobytes() for v in sums.values()], pa.binary())], ["part", "sums"])

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in slices(batches, text_column):
            seen = _Features(batch, text_column, columns, any(len(model.telling) for model in shared.value))
            for k, model in enumerate(shared.value):
                for view, found in enumerate(_sure_sums(seen, model)):
                    sums[2 * k + view] = sums.get(2 * k + view, 0) + found
        yield packed(sums)

    def total_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, found in zip(batch.column("part").to_pylist(), batch.column("sums")):
                sums[part] = sums.get(part, 0) + np.frombuffer(found.as_buffer())
        yield packed(sums)

    schema = "part int, sums binary"
    totals = docs.select(text_column, *columns).mapInArrow(sum_batches, schema).repartition("part").mapInArrow(total_batches, schema).collect()
    found = {part: np.frombuffer(sums).reshape(2 * GROUPS, -1) for part, sums in totals}
    empty = lambda width: np.zeros((2 * GROUPS, width + 1))
    return [(found.get(2 * k, empty(len(m.content))), found.get(2 * k + 1, empty(METADATA_SLOTS))) for k, m in enumerate(models)]


class _Learner:
    """One label's examples and models while they are co-trained."""

    PENALTY = 1e-2

    def __init__(self, content, metadata, label, telling, columns):
        self.label, self.telling, self.columns, self.width = label, telling, columns, content.shape[1]
        self.seen = np.flatnonzero((content > 0).sum(axis=0) >= 3)
        self.scale = np.where(self.seen < FIRST_STEP, SPREADS * (content[:, self.seen].std(axis=0) + 1e-4), STEP_SCALE).astype(np.float32)
        self.usual = float(np.log(label.mean() / (1 - label.mean())))
        self.views = [content[:, self.seen] / self.scale, metadata]
        self.held_out = np.zeros(len(label), bool)
        self.held_out[::4] = True
        if len(set(label[self.held_out])) < 2 or len(set(label[~self.held_out])) < 2:
            self.held_out[:] = False
        self.fit(None)

    def fit(self, sure: tuple[np.ndarray, np.ndarray] | None) -> None:
        """Fit both views to the labelled examples that are not held out, and to averages of sure ones."""
        used, self.weights = ~self.held_out, []
        for view, x in enumerate(self.views):
            x, y, weight = x[used], self.label[used].astype(float), np.ones(used.sum())
            if sure is not None:
                counts = sure[view][:, -1]
                means = (sure[view][:, :-1] / np.maximum(counts, 1)[:, None]).astype(np.float32)
                means = means[:, self.seen] / self.scale if view == 0 else means
                given = np.repeat([0.0, 1.0], GROUPS)
                own = [(given == kind) & (counts > 0) for kind in (0, 1)]
                for kind, share in ((0, 1 - y.mean()), (1, y.mean())):
                    if own[kind].any():
                        x, weight = np.concatenate([x, means[own[kind]]]), np.append(weight, SURE_WEIGHT * used.sum() * share * counts[own[kind]] / counts[own[kind]].sum())
                y = np.concatenate([y, given[own[0]], given[own[1]]])
            self.weights.append(_fit(x, y, self.PENALTY, weight=weight))

    def model(self) -> CoTrainedModel:
        """Both views as they are, calibrated and weighed on the held-out labels."""
        judged = self.held_out if self.held_out.any() else self.label >= 0
        logits = np.stack([v[judged] @ w[:-1] + w[-1] for v, w in zip(self.views, self.weights)], axis=1)
        weights = np.zeros(self.width)
        weights[self.seen] = self.weights[0][:-1] / self.scale
        content, metadata = (w.astype(float) for w in self.weights)
        mixture = _fit(logits, self.label[judged].astype(float), 1e-3, 500).astype(float)
        return CoTrainedModel(weights, float(content[-1]), metadata[:-1], float(metadata[-1]), mixture, self.columns, self.telling, self.usual)


def train_together(
    docs: DataFrame, labels: list[DataFrame], label_columns: list[str], by_word: list[bool], id_column: str = "doc_id", text_column: str = "text",
    metadata_columns: tuple[str, ...] = METADATA, max_labelled: int = MAX_LABELLED, rounds: int = ROUNDS,
) -> list[CoTrainedModel]:
    """Co-train a model for each kind of label, reading the documents once a round for all of them.

    Each is fitted to at most ``max_labelled`` labelled documents, chosen by a hash of their
    id, and to all others that it becomes sure of. Labels are 1 (good) or 0; rows with a NULL id
    or label are passed over. Without labels of both kinds there is nothing to learn: the model
    then gives every document 1. With ``by_word`` the text view also sees telling words.
    """
    learners, used = [], None
    for own, column, words_too in zip(labels, label_columns, by_word):
        chosen = _labelled(docs, own, id_column, column, max_labelled)
        used = chosen.select(id_column) if used is None else used.union(chosen.select(id_column))
        examples = _examples(docs, chosen, id_column, metadata_columns, text_column, words_too)
        learners.append(_Learner(*examples, metadata_columns) if len(set(examples[2])) > 1 else None)
    active = [learner for learner in learners if learner]
    others = docs.join(F.broadcast(used), id_column, "left_anti")
    for _ in range(rounds if active else 0):
        for learner, sure in zip(active, _sure_examples(others, [learner.model() for learner in active], text_column)):
            learner.fit(sure)
    nothing = CoTrainedModel(np.zeros(FEATURES), 0.0, np.zeros(METADATA_SLOTS), 0.0, np.array([0.0, 0.0, 50.0]), metadata_columns, np.zeros(0, np.uint64), 0.0)
    return [learner.model() if learner else nothing for learner in learners]


def train(docs: DataFrame, labels: DataFrame, label_column: str = "quality", **options) -> CoTrainedModel:
    """Co-train one model; see ``train_together``."""
    return train_together(docs, [labels], [label_column], [False], **options)[0]


def train_both(docs: DataFrame, labels: DataFrame, quality_column: str = "quality", toxic_column: str = "toxic", **options) -> tuple[CoTrainedModel, CoTrainedModel]:
    """Models of quality and of harmlessness. Toxic documents are labelled 1, so without labels nothing is toxic."""
    harmless = labels.withColumn(toxic_column, 1 - F.col(toxic_column))
    quality, clean = train_together(docs, [labels, harmless], [quality_column, toxic_column], [False, True], **options)
    return quality, clean


def score(
    docs: DataFrame, model: CoTrainedModel, id_column: str = "doc_id", text_column: str = "text", threshold: float = 0.5, harmless: CoTrainedModel | None = None,
) -> DataFrame:
    """One row per row of ``docs``: its id, ``content_score``, ``metadata_score``, ``quality_score`` and ``accepted``.

    Scores lie between 0 and 1. NULL and empty texts are scored by what remains, their
    metadata and the content model's bias. Whole texts are read. A model from
    ``train_both`` adds ``toxic_score`` and the verdict ``toxic``.
    """
    shared, columns = docs.sparkSession.sparkContext.broadcast((model, harmless)), model.metadata_columns
    names = [id_column, "content_score", "metadata_score", "quality_score", "accepted", *(["toxic_score", "toxic"] if harmless else [])]

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            quality, harmless = shared.value
            seen = _Features(batch, text_column, columns, len(quality.telling) > 0 or harmless is not None)
            content, metadata, both = quality.probabilities(seen)
            found = [content, metadata, both, both >= threshold]
            if harmless:
                toxic = 1 - harmless.probabilities(seen)[2]
                found += [toxic, toxic > TOXIC_FROM]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found)], names)

    kinds = {"accepted": T.BooleanType(), "toxic": T.BooleanType()}
    schema = T.StructType([docs.schema[id_column], *(T.StructField(name, kinds.get(name, T.DoubleType())) for name in names[1:])])
    return docs.select(id_column, text_column, *columns).mapInArrow(score_batches, schema)
