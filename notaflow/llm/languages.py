"""Language of a text: first its family, then the language within it.

A text is described by how often its character trigrams (as bytes, hashed into
a fixed number of slots) occur. A linear classifier picks the language family.
Within a family, one linear support vector machine per pair of languages
votes, so closely related languages are told apart by features that matter
between those two only.

Models are trained on a bounded, reproducible choice of labelled documents
(``SAMPLE`` in all); predictions read whole texts.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from notaflow.llm.batches import bounded, text_bytes

SLOTS = 4096
SAMPLE = 3000
UNDETERMINED = "und"
#: Languages of each family by their ISO 639-1 codes; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}


def family_of(language: str) -> str:
    code = language.lower().replace("_", "-").split("-")[0]
    return next((family for family, codes in FAMILIES.items() if code in codes), language)


def features(text: bytes) -> np.ndarray | None:
    """Square roots of the trigram shares of a lower-cased text, of length 1; None for a text without letters.

    Everything but letters is one space, so junk between words doesn't count.
    """
    plain = text.lower().translate(_LETTERS) if text.isascii() else _NOT_LETTERS.sub(" ", text.decode("utf-8", "replace").lower()).encode()
    codes = np.frombuffer(b" " + b" ".join(plain.split()) + b" ", np.uint8).astype(np.uint32)
    if len(codes) < 3:
        return None
    grams = (codes[:-2] << 16) | (codes[1:-1] << 8) | codes[2:]
    counts = np.bincount((grams * np.uint32(2654435761)) >> np.uint32(20), minlength=SLOTS)
    return np.sqrt(counts / counts.sum()).astype(np.float32)


_LETTERS = bytes(c if 97 <= c <= 122 else 32 for c in range(256))
# Marks belong to the letters before them; without one they are no letters, and neither are numerals.
_NOT_LETTERS = regex.compile(r"(?:[^\p{L}\p{M}]\p{M}*+)+|^\p{M}+")


def train_machine(rows: np.ndarray, signs: np.ndarray, penalty: float = 1e-4, rounds: int = 60) -> np.ndarray:
    """Weights (the last one a constant) of a linear support vector machine with squared hinge loss.

    Batch gradient descent with momentum on features as given; ``signs`` are 1 and -1,
    and both classes weigh the same.
    """
    share = np.where(signs > 0, 0.5 / max(1, (signs > 0).sum()), 0.5 / max(1, (signs < 0).sum())).astype(np.float32)
    weights, speed = np.zeros(rows.shape[1] + 1, np.float32), np.zeros(rows.shape[1] + 1, np.float32)
    for _ in range(rounds):
        ahead = weights + 0.9 * speed
        loss = np.maximum(0, 1 - signs * (rows @ ahead[:-1] + ahead[-1]))
        pull = share * signs * loss
        gradient = penalty * ahead - 2 * np.append(pull @ rows, pull.sum())
        speed = 0.9 * speed - 0.2 * gradient
        weights = weights + speed
    return weights


@dataclass
class LanguageModel:
    """One machine per family against the rest, and one per pair of languages within a family."""

    families: list[str]
    family_weights: np.ndarray
    languages: dict[str, list[str]]
    pairs: dict[str, list[tuple[int, int, np.ndarray]]]

    @classmethod
    def train(cls, rows: np.ndarray, labels: list[str]) -> LanguageModel:
        names = np.array(labels, object)
        groups = np.array([family_of(label) for label in labels], object)
        families = sorted(set(groups))
        against = [train_machine(rows, np.where(groups == family, 1, -1).astype(np.float32)) for family in families] if len(families) > 1 else [np.zeros(SLOTS + 1, np.float32)] * len(families)
        languages = {family: sorted(set(names[groups == family])) for family in families}
        pairs: dict[str, list[tuple[int, int, np.ndarray]]] = {}
        for family, members in languages.items():
            pairs[family] = []
            for i, j in itertools.combinations(range(len(members)), 2):
                chosen = (names == members[i]) | (names == members[j])
                signs = np.where(names[chosen] == members[i], 1, -1).astype(np.float32)
                pairs[family].append((i, j, train_machine(rows[chosen], signs)))
        return cls(families, np.array(against).reshape(len(families), SLOTS + 1), languages, pairs)

    def predict(self, rows: np.ndarray) -> tuple[list[str], np.ndarray]:
        """Each row's language, and the share of confidence it has: family times language, from margins."""
        margins = rows @ self.family_weights[:, :-1].T + self.family_weights[:, -1]
        family = margins.argmax(axis=1)
        score = _share(margins, family) if len(self.families) > 1 else np.ones(len(rows))
        names = np.empty(len(rows), object)
        for number, name in enumerate(self.families):
            at = np.flatnonzero(family == number)
            members = self.languages[name]
            votes = np.zeros((len(at), len(members)))
            for i, j, weights in self.pairs[name]:
                towards = 1 / (1 + np.exp(-4 * (rows[at] @ weights[:-1] + weights[-1])))
                votes[:, i] += towards
                votes[:, j] += 1 - towards
            best = votes.argmax(axis=1)
            if len(members) > 1:
                score[at] *= votes[np.arange(len(at)), best] / (len(members) - 1)
            names[at] = np.array(members, object)[best]
        return names.tolist(), np.clip(score, 0, 1)


def _share(margins: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    weights = np.exp(4 * (margins - margins.max(axis=1, keepdims=True)))
    return weights[np.arange(len(chosen)), chosen] / weights.sum(axis=1)


def train_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang", sample: int = SAMPLE) -> LanguageModel:
    """A model from rows with a label and a text: about ``sample`` of them, as many of each language.

    Rows are chosen by a hash of their id, so the choice is the same on every
    run; texts become features on the executors, and only those are collected.
    At most the ``sample`` most frequent languages are learned; the label ``und`` counts as none.
    """
    usable = labelled.filter((F.col(label_col) != UNDETERMINED) & F.col(text_col).isNotNull())
    counts = usable.groupBy(F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc("rows"), "label").limit(sample)
    share = F.lit(float(sample)) / F.count(F.lit(1)).over(Window.partitionBy()) / F.col("rows")
    shares = counts.select("label", share.alias("share"))
    chance = F.xxhash64(F.lit("languages"), F.col(id_col)).bitwiseAND(F.lit((1 << 52) - 1)) / float(1 << 52)
    rows = usable.select(F.col(text_col).alias("text"), F.col(label_col).alias("label"), chance.alias("chance"))
    chosen = rows.join(F.broadcast(shares), "label").filter("chance < share").select("text", "label")

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            found = [features(text) for text in text_bytes(batch)]
            kept = [i for i, row in enumerate(found) if row is not None]
            labels = batch.column("label").take(pa.array(kept, pa.int64()))
            yield pa.RecordBatch.from_arrays([labels.cast(pa.string()), pa.array([found[i].astype(np.float16).tobytes() for i in kept], pa.binary())], ["label", "features"])

    table = chosen.mapInArrow(describe, "label string, features binary").toPandas().sort_values(["label", "features"])
    rows = np.frombuffer(b"".join(table["features"]), np.float16).astype(np.float32).reshape(-1, SLOTS)
    return LanguageModel.train(rows, table["label"].tolist())


def with_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` (0 to 1), from the whole text alone.

    A null text, one without a letter, or a model that has learned no language gives ``und`` and score 0.
    Columns of ``docs`` with the two new names are replaced.
    """
    kept = [field for field in docs.schema if field.name not in ("lang_pred", "lang_score")]
    schema = T.StructType([*kept, T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType())])
    names = [field.name for field in kept]

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, text_col):
            found = [features(text) for text in text_bytes(batch, text_col)]
            at = [i for i, row in enumerate(found) if row is not None]
            languages, scores = [UNDETERMINED] * batch.num_rows, np.zeros(batch.num_rows)
            if at and model.families:
                predicted, scores[at] = model.predict(np.array([found[i] for i in at]))
                for i, language in zip(at, predicted):
                    languages[i] = language
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(languages), pa.array(scores)], [*names, "lang_pred", "lang_score"])

    return docs.select([F.col(f"`{name}`") for name in names]).mapInArrow(predict, schema)


def drop_undetermined(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without the documents that have no language: null texts and texts without a letter.

    All others stay, also if the model has learned no language because no document has a label.
    """
    if not model.families:

        def lettered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in bounded(batches):
                yield batch.filter(pa.array([features(text) is not None for text in text_bytes(batch)], pa.bool_()))

        return docs.mapInArrow(lettered, docs.schema)
    plain = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])  # names that can't clash with those of the prediction
    found = with_language(plain, model, plain.columns[docs.columns.index("text")])
    return found.filter(F.col("lang_pred") != UNDETERMINED).select(*plain.columns).toDF(*docs.columns)
