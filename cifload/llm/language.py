"""Language identification in two steps: first the language family, then the language within it.

Closely related languages share most letter sequences, so a single classifier spends its weights on
telling families apart. Here one set of linear support vector machines separates the families, and
within each family one-versus-one machines separate its languages. A text is described by how often
each letter trigram occurs in it, over the whole text.

Defined cases: a null text, or one without any letter, is `und` (undetermined) with score 0; when there
are no labelled texts, every text with letters has a null language and score 0; the label `und` names no
language and is not learned; with a single known language every other text is that one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from cifload.llm.text_arrays import free_memory, freeing, slices, text_bytes

UNDETERMINED = "und"
BUCKETS = 4096

#: Families of common languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": "af da de en is lb nb nl nn no sv yi", "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk", "turkic": "az kk ky tk tr tt uz",
    "uralic": "et fi hu", "baltic": "lt lv", "celtic": "br cy ga gd", "indo-aryan": "bn gu hi mr ne pa ur",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}


def trigram_profile(texts: pa.Array) -> np.ndarray:
    """Per text the square roots of its letter trigrams' shares, hashed into BUCKETS columns: rows of
    length one, so that long and short texts compare."""
    data, starts = text_bytes(pc.utf8_lower(pc.fill_null(texts, "")))
    letter = (data >= 0x80) | ((data >= 97) & (data <= 122))
    # Everything between two words counts as one blank.
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    rows = np.repeat(np.arange(len(texts)), np.diff(starts))[kept]
    code = np.where(letter, data, 32)[kept].astype(np.uint32)
    out = np.zeros((len(texts), BUCKETS), dtype=np.float32)
    if len(code) > 2:
        gram = (code[:-2] << 16 | code[1:-1] << 8 | code[2:]) * np.uint32(2654435761) >> np.uint32(20)
        inside = rows[:-2] == rows[2:]
        flat = rows[:-2][inside] * BUCKETS + gram[inside]
        out = np.sqrt(np.bincount(flat, minlength=out.size).reshape(out.shape).astype(np.float32))
    return out / np.maximum(np.sqrt((out * out).sum(axis=1, keepdims=True)), 1e-9)


def support_vector_machine(x: np.ndarray, sign: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights (the last is the offset) of a linear machine with squared hinge loss, both classes
    weighing the same, by accelerated gradient descent."""
    share = np.where(sign > 0, 0.5 / max((sign > 0).sum(), 1), 0.5 / max((sign < 0).sum(), 1)).astype(np.float32)
    weights = ahead = np.zeros(x.shape[1] + 1, np.float32)
    for step in range(steps):
        pull = share * sign * np.maximum(0, 1 - sign * (x @ ahead[:-1] + ahead[-1]))
        following = ahead + 0.25 * (2 * np.append(pull @ x, pull.sum()) - penalty * ahead)
        ahead = following + step / (step + 3) * (following - weights)
        weights = following
    return weights.astype(np.float32)


@dataclass
class Choice:
    """One-versus-one machines over a set of labels."""
    labels: list[str]
    pairs: list[tuple[int, int]] = field(default_factory=list)
    weights: np.ndarray | None = None

    @classmethod
    def of(cls, labels: list[str], duels: dict[tuple[str, str], bytes]) -> Choice:
        """A choice between sorted labels from the stored weights of each pair's duel."""
        pairs = list(combinations(range(len(labels)), 2))
        weights = [np.frombuffer(duels[labels[a], labels[b]], np.float32) for a, b in pairs]
        return cls(labels, pairs, np.array(weights).T if weights else None)

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The label with the best weakest duel, and the chance a logistic curve gives that duel."""
        if self.weights is None:
            return np.zeros(len(x), np.int64), np.ones(len(x))
        margin = x @ self.weights[:-1] + self.weights[-1]
        worst = np.full((len(x), len(self.labels)), np.inf)
        for k, (a, b) in enumerate(self.pairs):
            worst[:, a] = np.minimum(worst[:, a], margin[:, k])
            worst[:, b] = np.minimum(worst[:, b], -margin[:, k])
        best = worst.argmax(axis=1)
        return best, 1 / (1 + np.exp(-4 * worst[np.arange(len(x)), best].clip(-20, 20)))


@dataclass
class LanguageModel:
    families: Choice
    members: dict[str, Choice]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        names, scores = np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts))
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        if not self.families.labels:
            names[lettered] = None
        if not self.families.labels or not lettered.any():
            return names, scores
        x = trigram_profile(texts)
        family, sure = self.families.predict(x)
        for i, label in enumerate(self.families.labels):
            rows = np.flatnonzero(lettered & (family == i))
            if len(rows):
                choice = self.members[label]
                own, certain = choice.predict(x[rows])
                names[rows] = np.array(choice.labels, dtype=object)[own]
                scores[rows] = sure[rows] * certain
        return names, scores


def _fit_duel(table: pa.Table) -> pa.Table:
    """The machine between two labels from all their rows (duel, first, profile); the profiles come in half precision."""
    x = np.frombuffer(text_bytes(table.column("profile").combine_chunks())[0], np.float16).reshape(-1, BUCKETS)
    sign = np.where(table.column("first").to_numpy(), 1, -1).astype(np.float32)
    weights = support_vector_machine(x.astype(np.float32), sign)
    del x
    free_memory()
    return pa.table({"duel": table.column("duel").slice(0, 1), "weights": pa.array([weights.tobytes()], pa.binary())})


def fit(labelled: DataFrame, per_language: int = 800) -> LanguageModel:
    """Learn every language of the (text, lang) rows, from at most `per_language` texts each, spread evenly by
    hash. Each pair of families, and of languages in a family, is told apart in a task of its own, which
    holds the sample of these two alone; only the weights reach the driver."""
    rows = (labelled.where((F.col("lang") != UNDETERMINED) & F.col("text").isNotNull())
            .select("lang", "text", F.pmod(F.xxhash64("text"), F.lit(1 << 30)).alias("spread")))
    counts = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("count"), F.min("spread").alias("least")).collect()
    if not counts:
        return LanguageModel(Choice([]), {})
    spark = labelled.sparkSession
    # The text with the least hash is always in, so that no language of a few much repeated texts is missed.
    limits = spark.createDataFrame([(r["lang"], max(r["least"], int(min(1.0, 1.2 * per_language / r["count"]) * (1 << 30)))) for r in counts],
                                   "lang string, most long")
    order = F.row_number().over(Window.partitionBy("lang").orderBy("spread"))
    sample = (rows.join(F.broadcast(limits), "lang").where("spread <= most")
              .withColumn("place", order).where(F.col("place") <= per_language).select("lang", "text"))

    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", rows=256):
                x = trigram_profile(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array([r.tobytes() for r in x.astype(np.float16)])], ["lang", "profile"])

    members: dict[str, list[str]] = {}
    for lang in sorted(r["lang"] for r in counts):
        members.setdefault(FAMILY_OF.get(lang, lang), []).append(lang)
    # Every text helps to tell families apart and languages within its own.
    families = sorted(members)
    duels = [(a, b, members[a], members[b]) for a, b in combinations(families, 2)]
    between = len(duels)
    duels += [(a, b, [a], [b]) for family in families for a, b in combinations(members[family], 2)]
    sides = [(lang, k, first) for k, (_, _, one, other) in enumerate(duels) for first, langs in ((True, one), (False, other)) for lang in langs]
    learned = (sample.mapInArrow(freeing(profiles), "lang string, profile binary")
               .join(F.broadcast(spark.createDataFrame(sides, "lang string, duel int, first boolean")), "lang")
               .select("duel", "first", "profile").groupBy("duel").applyInArrow(_fit_duel, "duel int, weights binary"))
    weights = {r["duel"]: r["weights"] for r in learned.collect()} if duels else {}
    won = [{duels[k][:2]: w for k, w in weights.items() if (k < between) == across} for across in (True, False)]
    return LanguageModel(Choice.of(families, won[0]), {family: Choice.of(langs, won[1]) for family, langs in members.items()})


def identify(docs: DataFrame, model: LanguageModel, text_column: str = "text", keep_text: bool = True,
             label_column: str = "lang_pred", score_column: str = "score") -> DataFrame:
    """Add the language and its score (0 to 1) to each document, in place of columns of these names; other columns
    stay, the text if `keep_text`."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = StructType([f for f in docs.schema if f.name.lower() not in (label_column.lower(), score_column.lower()) and (keep_text or f.name != text_column)])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_column, rows=256):
                names, scores = shared.value.predict(part.column(text_column))
                columns = {n: part.column(n) for n in kept.names} | {label_column: pa.array(names, pa.string()), score_column: pa.array(scores)}
                yield pa.RecordBatch.from_pydict(columns)

    rest = docs.drop(label_column, score_column)
    return rest.mapInArrow(freeing(predict), StructType([*kept, StructField(label_column, StringType()), StructField(score_column, DoubleType())]))


def held_out(doc_id: Column) -> Column:
    """A quarter of all ids, never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2
