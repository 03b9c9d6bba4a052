"""Language-model scoring by deleted interpolation.

A word's probability after another word mixes three estimates: how often the
pair follows the first word, how often the word occurs at all, and an equal
share for every word.  How far a pair count can be trusted depends on how
often its first word was seen, so each range of context frequency has mixture
weights of its own.  They are learned by expectation-maximisation on the part
of the training texts that is left out of the counts for this purpose; the
final scores then use the counts of all training texts.

Counts are exact and cover every training text (see ``corpus_lookup``).  Words
are told apart by 64-bit hashes, pairs by shorter ones.  The weights are fitted on a table of
rounded probabilities that sums up all left-out words and whose size does not
depend on the corpus.

Words are split at ASCII blanks, with A-Z as a-z, and each text ends with an
end token.  Null and empty texts consist of that token alone.  Repeated rows
count and are scored one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.llm import corpus_lookup
from tabclass.llm.columns import text_crc
from tabclass.llm.hashing import mix, text_bytes, word_hashes
from tabclass.sources.tables import read_table
from tabclass.sources.workspace import materialize

END = np.uint64(0x5851F42D4C957F2C)
HOW = ("sum", "sum", "first")
SPARE_BITS = 17
STEPS_PER_OCTAVE = 4
ROUNDS = 100
COUNTED = (
    "doc_id long, held_out boolean, left_out boolean, n_tokens long, new_words long, "
    "words binary, pairs binary, words_left_out binary, pairs_left_out binary"
)


def _tokens(texts: pa.Array, total: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word keys (even), pair keys (odd), and where each text's tokens start."""
    hashes, counts = word_hashes(*text_bytes(texts))
    starts = np.concatenate([[0], np.cumsum(counts + 1)])
    words = np.empty(starts[-1], np.uint64)
    ends = np.zeros(len(words), bool)
    ends[starts[1:] - 1] = True
    words[ends] = END
    words[~ends] = hashes
    before = np.roll(words, 1)
    before[starts[:-1]] = END
    pairs = mix(before * np.uint64(3) + mix(words))
    return words & ~np.uint64(1), corpus_lookup.shorten(pairs, total, SPARE_BITS) | np.uint64(1), starts


def _asked(docs: pa.Table, total: int) -> tuple:
    """Tokens of a shard, its different keys, and how often each occurs in training and in left-out texts."""
    words, pairs, starts = _tokens(corpus_lookup.read_texts(docs["text"]), total)
    keys, index = np.unique(np.concatenate([words, pairs]), return_inverse=True)
    lengths = np.diff(starts)
    counts = []
    for mask in (~docs["held_out"].to_numpy(), docs["left_out"].to_numpy()):
        weights = np.tile(np.repeat(mask, lengths), 2)
        counts.append(np.bincount(index[weights], minlength=len(keys)).astype(np.int64))
    return index, starts, keys, [*counts, np.zeros(len(keys), np.int64)]


def corpus_counts(docs: DataFrame) -> DataFrame:
    """For each document the corpus counts of its words and pairs, in text order.

    ``docs`` has ``doc_id``, ``text``, ``held_out`` (not trained on) and
    ``left_out`` (trained on, but kept for fitting the weights).
    """
    sharded, parts, size = corpus_lookup.into_shards(docs, "doc_id")

    def ask(table: pa.Table) -> pa.Table:
        _, _, keys, counts = _asked(table, size)
        return corpus_lookup.requests(table["shard"][0].as_py(), keys, counts, parts)

    def count(table: pa.Table, answered: pa.Table) -> pa.Table:
        index, starts, keys, own = _asked(table, size)
        total, left_out, first = corpus_lookup.read_answers(answered, keys, own, HOW, parts)
        n = len(index) // 2
        new_words = int(first[(keys % np.uint64(2) == 0) & (total > 0)].sum())
        rows = []
        ids, held, left = (table[c].to_pylist() for c in ("doc_id", "held_out", "left_out"))
        for i, (a, b) in enumerate(zip(starts[:-1], starts[1:], strict=True)):
            word, pair = index[a:b], index[n + a : n + b]
            row = [ids[i], held[i], left[i], b - a, new_words if i == 0 else 0]
            row += [corpus_lookup.pack(c) for c in (total[word], total[pair])]
            row += [corpus_lookup.pack(c) for c in (left_out[word], left_out[pair])] if left[i] else [None, None]
            rows.append(row)
        names = [c.split()[0] for c in COUNTED.split(", ")]
        kinds = [pa.int64(), pa.bool_(), pa.bool_(), pa.int64(), pa.int64(), *[pa.binary()] * 4]
        return pa.Table.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    asked = sharded.groupBy("shard").applyInArrow(ask, corpus_lookup.REQUEST)
    answered = corpus_lookup.answers(asked, HOW)
    return sharded.groupBy("shard").cogroup(answered.groupBy("shard")).applyInArrow(count, COUNTED)


def _frequency_range(context: np.ndarray) -> np.ndarray:
    """0 for an unseen context, else one more than the whole part of its count's binary logarithm."""
    return np.frexp(context.astype(float))[1]


def _estimates(words: np.ndarray, pairs: np.ndarray, starts: np.ndarray, end_count: float, n: float) -> tuple:
    """Context frequency range, word estimate and pair estimate for each token."""
    context = np.roll(words, 1)
    context[starts] = end_count
    pair = np.divide(pairs, context, out=np.zeros(len(pairs)), where=context > 0)
    return _frequency_range(context), words / max(n, 1), pair


def _joined(column: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    arrays = [corpus_lookup.unpack(v) for v in column]
    return np.concatenate(arrays), np.concatenate([[0], np.cumsum([len(a) for a in arrays])[:-1]])


def fit_weights(counted: DataFrame, n: int, n_left_out: int, ends: int, ends_left_out: int, vocabulary: int) -> np.ndarray:
    """Mixture weights (equal share, word, pair) for each range of context frequency."""

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            words, starts = _joined(batch["words"])
            words = words - _joined(batch["words_left_out"])[0]
            pairs = _joined(batch["pairs"])[0] - _joined(batch["pairs_left_out"])[0]
            ranges, word, pair = _estimates(words, pairs, starts, ends - ends_left_out, n - n_left_out)
            with np.errstate(divide="ignore"):
                steps = [np.maximum(np.rint(np.log2(p) * STEPS_PER_OCTAVE), -1000) for p in (word, pair)]
            cells = pd.DataFrame({"context": ranges, "word": steps[0], "pair": steps[1]}).astype("int32")
            yield cells.value_counts(sort=False).rename("n").reset_index()

    cells = (
        counted.where("left_out")
        .select("words", "pairs", "words_left_out", "pairs_left_out")
        .mapInPandas(summarise, "context int, word int, pair int, n long")
        .groupBy("context", "word", "pair")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    weights = np.tile([0.1, 0.5, 0.4], (65, 1))
    weights[0] = [0.1, 0.9, 0.0]
    for context, rows in cells.groupby("context"):
        chances = np.stack([np.full(len(rows), 1 / (vocabulary + 1)), *(_probability(rows[c]) for c in ("word", "pair"))], axis=1)
        seen = rows["n"].to_numpy(float)[:, None]
        # One more event for each estimate keeps every weight above zero.
        for _ in range(ROUNDS):
            shares = weights[context] * chances
            found = (seen * shares / shares.sum(axis=1, keepdims=True)).sum(axis=0) + 1
            found[2] *= context > 0
            weights[context] = found / found.sum()
    return weights


def _probability(steps: pd.Series) -> np.ndarray:
    return np.where(steps <= -1000, 0.0, 2.0 ** (steps / STEPS_PER_OCTAVE))


def score_texts(docs: DataFrame, id_col: str, text_col: str, held_out: F.Column, left_out: F.Column) -> DataFrame:
    """The log10 probability of every text under a model of the texts that aren't held out."""
    source = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), held_out.alias("held_out"), left_out.alias("left_out")
    )
    counted = materialize(corpus_counts(source))
    trained = F.when(~F.col("held_out"), F.col("n_tokens"))
    sums = counted.agg(
        F.coalesce(F.sum(trained), F.lit(0)).alias("n"),
        F.count(trained).alias("ends"),
        F.coalesce(F.sum("new_words"), F.lit(0)).alias("vocabulary"),
        F.coalesce(F.sum(F.when(F.col("left_out"), F.col("n_tokens"))), F.lit(0)).alias("n_left_out"),
        F.count_if("left_out").alias("ends_left_out"),
    ).first()
    n, ends, vocabulary = sums["n"], sums["ends"], sums["vocabulary"]
    weights = fit_weights(counted, n, sums["n_left_out"], ends, sums["ends_left_out"], vocabulary)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            words, starts = _joined(batch["words"])
            ranges, word, pair = _estimates(words, _joined(batch["pairs"])[0], starts, ends, n)
            mixed = weights[ranges]
            chance = mixed[:, 0] / (vocabulary + 1) + mixed[:, 1] * word + mixed[:, 2] * pair
            result = batch[["doc_id", "held_out", "n_tokens"]].copy()
            result["n_known"] = np.add.reduceat((words > 0).astype(np.int64), starts)
            result["train_tokens"] = n
            result["base_score"] = np.add.reduceat(np.log10((words + 1) / (n + vocabulary + 1)), starts)
            result["score"] = np.add.reduceat(np.log10(chance), starts)
            yield result

    result = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return counted.select("doc_id", "held_out", "n_tokens", "words", "pairs").mapInPandas(score, result)


def language_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; a seventh of them is held out, and a 49th is left out to fit the weights."""
    crc = text_crc("doc_id")
    return score_texts(read_table(spark, data_dir, "documents"), "doc_id", "text", crc % 7 == 2, crc % 49 == 3)
