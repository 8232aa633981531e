"""Scoring texts with a probabilistic suffix tree over words.

The tree's states are contexts of up to ``CONTEXT_WORDS`` words.  A context is
retained if the words that follow it diverge from what the next shorter state
predicts: the log-likelihood ratio of its followers, each predicted from the
others, must exceed the logarithm of their count.  (A context seen once has
no others, so its ratio is never above zero.)  The next word's probability
under a state is its count, smoothed with some more counts that are spread
like the prediction of the next shorter state; of ``WEIGHTS``, a state takes
the number of them with the highest ratio.  The root smooths word counts with
a tenth each.  A word is predicted by the longest retained suffix of what
precedes it in its text.

Documents are grouped into blocks and stored once.  For each context length,
every block asks the shards of the tree about the distinct (context, word)
pairs it holds, sending its own training counts and the shorter state's
prediction along; shards add the counts up, test their contexts and answer
block by block.  So no task holds the tree, and what moves is pre-aggregated
and packed.  Shards split by context, except for contexts that hold more than
one in ``FREQUENT`` training tokens: these are spread over all shards by word,
and the few sums that their test needs are added up across shards.

A null text has no words, only its end.  Words and contexts are told apart by
hashes; followers of one context by 24 bits, which only affects the model.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.corpus import held_out, read_corpus_table, text_or_empty
from fleetlake.llm.packing import pack, unpack
from fleetlake.llm.words import mix, word_hashes
from fleetlake.workspace import new_work_dir, unique_name

CONTEXT_WORDS = 2
WEIGHTS = 4.0 ** np.arange(12)
FREQUENT = 1_000
FOLDS = 10
BLOCK_BYTES = 8 << 20
END = np.uint64(0x5851F42D4C957F2D)
_FOLLOWER = np.uint64(0xFFFFFF)
_BITS = 1024  # steps in which a prediction's negative binary logarithm is sent


@dataclass
class Tree:
    """What all tasks know of the tree."""

    shards: int
    total: int = 0  # training tokens
    known: int = 0  # distinct words among them
    frequent: dict[int, pd.Series] = field(default_factory=dict)  # by length: weights of frequent states by context


def retained_weights(sums: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """The smoothing weight of each context, 0 if it is not retained, from its ``ratio_sums`` and count."""
    ratios = sums - seen[:, None] * np.log2(np.maximum(seen[:, None] - 1, 0) + WEIGHTS)
    best = np.argmax(ratios, axis=1)
    kept = ratios[np.arange(len(best)), best] > np.log2(np.maximum(seen, 1))
    return np.where(kept, WEIGHTS[best], 0).astype(np.int64)


def ratio_sums(group: np.ndarray, groups: int, counts: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """For each group of followers and each weight, the part of the log-likelihood ratio that adds up over followers.

    A follower seen ``c`` times, which the shorter state predicts with
    probability ``p``, adds ``c * log2((c - 1) / p + weight)``.
    """
    often = np.flatnonzero(counts > 1)
    lift, times, of = (counts[often] - 1) * np.exp2(bits[often]), counts[often], group[often]
    once = np.bincount(group[counts == 1], minlength=groups)
    return np.stack([once * np.log2(w) + np.bincount(of, weights=times * np.log2(lift + w), minlength=groups)
                     for w in WEIGHTS], axis=1)


class Block:
    """A block of texts as tokens, with what the tree has answered so far."""

    def __init__(self, texts: pd.DataFrame, answers: pd.DataFrame, tree: Tree):
        hashes, bounds = word_hashes(pa.array(texts["text"], pa.large_string()))
        self.lengths = np.diff(bounds) + 1
        self.tokens = np.insert(hashes, bounds[1:], END)
        self.bounds = np.append(0, np.cumsum(self.lengths))
        self.place = np.arange(len(self.tokens)) - np.repeat(self.bounds[:-1], self.lengths)
        self.training = np.repeat(~texts["held_out"].to_numpy(dtype=bool), self.lengths)
        self.tree = tree
        self.answers = {(r.length, r.shard): r.answer for r in answers.itertuples()}
        self.context = np.zeros(len(self.tokens), dtype=np.uint64)
        self.counts = self.base = self.chance = np.ones(len(self.tokens))

    def questions(self, length: int) -> tuple[np.ndarray, ...]:
        """(asked, shard of each, whether its context is frequent, its first token, pair of each token, tokens, context counts)."""
        if length == 0:
            at, seen = np.arange(len(self.tokens)), np.full(len(self.tokens), self.tree.total)
            pairs = self.tokens
            frequent = np.ones(len(at), dtype=bool)
        else:
            # The count of a context is that of its last word after the words before.
            at = np.flatnonzero(self.place >= length)
            at = at[self.counts[at - 1] > 1]
            seen = self.counts[at - 1]
            context = mix(self.context[at - 1] + self.tokens[at - 1])
            self.context = np.zeros(len(self.tokens), dtype=np.uint64)
            self.context[at] = context
            pairs = (context & ~_FOLLOWER) | (self.tokens[at] & _FOLLOWER)
            frequent = seen * FREQUENT > self.tree.total
        asked, first, of = np.unique(pairs, return_index=True, return_inverse=True)
        frequent = frequent[first]
        shard = np.where(frequent, mix(asked), mix(asked & ~_FOLLOWER)) % np.uint64(self.tree.shards)
        return asked, shard.astype(np.int64), frequent, at[first], of, at, seen

    def read(self, length: int) -> None:
        """Take in the answers for contexts of ``length`` words."""
        asked, shard, frequent, _, of, at, seen = self.questions(length)
        value = np.zeros(len(asked), dtype=np.int64)
        order = np.argsort(shard, kind="stable")
        ends = np.searchsorted(shard[order], np.arange(self.tree.shards + 1))
        for number in np.flatnonzero(np.diff(ends)).tolist():
            answer = unpack(self.answers[length, number], False).view(np.int64)
            value[order[ends[number]:ends[number + 1]]] = answer
        joint, weight = (value >> 32).astype(np.float64), (value & 0xFFFFFFFF).astype(np.float64)
        self.counts = np.zeros(len(self.tokens))
        self.counts[at] = joint[of]
        if length == 0:
            self.base = self.chance = (self.counts + 0.1) / (self.tree.total + 0.1 * (self.tree.known + 1))
            return
        contexts = (asked[frequent] & ~_FOLLOWER).view(np.int64)
        weight[frequent] = self.tree.frequent[length].reindex(contexts, fill_value=0).to_numpy()
        weight = weight[of]
        better = (joint[of] + weight * self.chance[at]) / np.maximum(seen + weight, 1)
        self.chance = self.chance.copy()
        self.chance[at] = np.where(weight > 0, better, self.chance[at])

    def ask(self, length: int) -> pd.DataFrame:
        asked, shard, frequent, first, of, at, _ = self.questions(length)
        own = np.bincount(of[self.training[at]], minlength=len(asked)).astype(np.uint64)
        bits = np.clip(np.rint(-np.log2(self.chance[first]) * _BITS), 0, 0xFFFF).astype(np.uint64)
        told = np.where(own > 0, (own << np.uint64(17)) | (frequent.astype(np.uint64) << np.uint64(16)) | bits, 0)
        order = np.argsort(shard, kind="stable")
        ends = np.searchsorted(shard[order], np.arange(self.tree.shards + 1))
        rows = [(number, pack(asked[part], True), pack(told[part], False))
                for number in np.flatnonzero(np.diff(ends)).tolist()
                for part in [order[ends[number]:ends[number + 1]]]]
        return pd.DataFrame(rows, columns=["shard", "asked", "told"]).astype({"shard": "int64"})


def _ask(length: int, tree: Tree):
    """A block's questions about contexts of ``length`` words, one row per shard."""

    def ask(key: tuple, texts: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        block = Block(texts, answers, tree)
        for earlier in range(length):
            block.read(earlier)
        return block.ask(length).assign(block=key[0])

    return ask


def _answer(length: int):
    """A shard's answers: for every pair asked, its training count, and its context's smoothing weight if retained."""

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        asked = [unpack(a, True) for a in rows["asked"]]
        told = np.concatenate([unpack(t, False) for t in rows["told"]])
        pairs, of = np.unique(np.concatenate(asked), return_inverse=True)
        total = np.bincount(of, weights=(told >> np.uint64(17)).astype(np.float64))
        weights = np.zeros(len(pairs), dtype=np.int64)
        shared = []
        if length:
            # All blocks that hold a pair in training tell the same of it.
            about = np.zeros(len(pairs), dtype=np.int64)
            about[of[told > 0]] = (told[told > 0] & np.uint64(0x1FFFF)).astype(np.int64)
            contexts, group = np.unique(pairs & ~_FOLLOWER, return_inverse=True)
            seen = np.bincount(group, weights=total)
            sums = ratio_sums(group, len(contexts), total, (about & 0xFFFF) / _BITS)
            weights = retained_weights(sums, seen)[group]
            frequent = np.unique(group[about > 0xFFFF])
            shared = list(zip(contexts[frequent].view(np.int64).tolist(), seen[frequent].tolist(), sums[frequent].tolist()))
        value = ((total.astype(np.int64) << 32) + weights)[of]
        parts = np.split(value, np.cumsum([len(a) for a in asked])[:-1])
        out = pd.DataFrame({"block": rows["block"], "shard": rows["shard"], "length": length,
                            "answer": [pack(p.view(np.uint64), False) for p in parts]})
        out["tokens"], out["known"] = 0, 0
        out.loc[out.index[0], ["tokens", "known"]] = [int(total.sum()), int((total > 0).sum())]
        out["frequent"] = [shared] + [[]] * (len(out) - 1)
        return out

    return answer


ANSWERS = ("block long, shard long, length long, answer binary, tokens long, known long, "
           "frequent array<struct<context: long, seen: double, sums: array<double>>>")


def _frequent_weights(answered: DataFrame) -> pd.Series:
    """The smoothing weights of the frequent contexts, 0 if not retained; they are fewer than ``FREQUENT``."""
    parts = answered.selectExpr("inline(frequent)").groupBy("context").agg(
        F.sum("seen"), *(F.sum(F.col("sums")[i]) for i in range(len(WEIGHTS)))).collect()
    table = np.array([r[1:] for r in parts], dtype=np.float64).reshape(-1, 1 + len(WEIGHTS))
    return pd.Series(retained_weights(table[:, 1:], table[:, 0]), index=np.array([r[0] for r in parts], dtype=np.int64))


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of all texts of ``docs`` (doc_id, text, held_out), learnt from those not held out.

    Returns doc_id, held_out, n_tokens, n_known (seen in training),
    train_tokens, base_score (word counts alone) and score.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", text_or_empty().alias("text"), "held_out")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    table = unique_name("text_blocks")
    docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks))).repartition(
        blocks, "block").write.bucketBy(blocks, "block").option("path", new_work_dir(spark, table)).saveAsTable(table)
    texts = spark.table(table)
    answers = spark.createDataFrame([], ANSWERS).drop("frequent")
    tree = Tree(shards=blocks)

    for length in range(CONTEXT_WORDS + 1):
        asked = texts.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
            _ask(length, tree), "shard long, asked binary, told binary, block long")
        path = new_work_dir(spark, f"answers-{length}")
        asked.groupBy("shard").applyInPandas(_answer(length), ANSWERS).write.parquet(path)
        answered = spark.read.parquet(path)
        answers = answers.unionByName(answered.drop("frequent")) if length else answered.drop("frequent")
        if length == 0:
            total, known = answered.agg(F.sum("tokens"), F.sum("known")).first()
            tree = replace(tree, total=total or 0, known=known or 0)
        else:
            tree = replace(tree, frequent=tree.frequent | {length: _frequent_weights(answered)})

    def score(own: pd.DataFrame, answered: pd.DataFrame) -> pd.DataFrame:
        block = Block(own, answered, tree)
        block.read(0)
        known = block.counts > 0
        for length in range(1, CONTEXT_WORDS + 1):
            block.read(length)
        add = lambda x: np.add.reduceat(x, block.bounds[:-1])
        return pd.DataFrame({
            "doc_id": own["doc_id"].astype("Int64"), "held_out": own["held_out"], "n_tokens": block.lengths,
            "n_known": add(known.astype(np.int64)), "train_tokens": tree.total,
            "base_score": add(np.log10(block.base)), "score": add(np.log10(block.chance)),
        })

    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under a model of the documents that are not held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_texts(docs.select("doc_id", "text", held_out("doc_id", FOLDS).alias("held_out")))
