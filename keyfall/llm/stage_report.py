"""How much text each stage of a corpus pipeline removes, by source and language."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfall.llm.byte_bpe import broadcast_ranks, token_count
from keyfall.llm.storage import staged

AMOUNTS = ("documents", "characters", "tokens")
# Columns that go through the stages with the documents.
CHARS, TOKENS = "counted_characters", "counted_tokens"


def stage_report(docs: DataFrame, stages: list[tuple[str, Callable[[DataFrame], DataFrame]]],
                 vocabulary: str) -> DataFrame:
    """Run the stages and compare what each group of documents has before and after each.

    Every stage but the last takes and returns documents (``doc_id``, ``text``,
    ``source``, ``lang`` and any others); the last returns packed sequences with
    ``pieces``.  Ids must be unique.  Returns a row for each source, language
    and stage: ``documents``, ``characters`` and ``tokens`` as stored, and what
    the stage removed of them.  Null is a source and a language of its own.  A
    document counts while it has text; those without any go in the first stage.
    A cut can leave more tokens than before, so removed tokens may be negative.

    Only texts that a stage has cut are tokenised again.  The last stage finds
    the documents' tokens in the column ``TOKENS`` and need not count them.
    """
    ranks = broadcast_ranks(docs, vocabulary)

    def counted(rows: DataFrame, name: str) -> DataFrame:
        chars = F.coalesce(F.length("text"), F.lit(0)).cast("bigint")
        is_new = chars != F.col(CHARS)
        sized = rows.withColumn("text_to_count", F.when(is_new, F.col("text")))
        tokens = F.when(is_new, token_count(ranks, "text_to_count")).otherwise(F.col(TOKENS))
        return staged(sized.withColumns({TOKENS: tokens, CHARS: chars}).drop("text_to_count"), name)

    def amounts(rows: DataFrame, step: int) -> DataFrame:
        present = F.lit(1) if step == 0 else F.when(F.col(CHARS) > 0, 1).otherwise(0)
        return rows.groupBy("source", "lang").agg(
            F.lit(step).alias("step"), F.sum(present).alias("documents"), F.sum(CHARS).alias("characters"),
            F.sum(TOKENS).alias("tokens"))

    uncounted = F.lit(-1).cast("bigint")
    current = counted(docs.withColumns({CHARS: uncounted, TOKENS: uncounted}), "counted_documents")
    found = [amounts(current, 0)]
    for step, (name, stage) in enumerate(stages[:-1], 1):
        current = counted(stage(current), name)
        found.append(amounts(current, step))
    name, pack = stages[-1]
    packed = staged(pack(current), name).select(F.explode("pieces").alias("piece")).groupBy(
        F.col("piece.id").alias("doc_id")).agg(F.sum("piece.length").alias("packed"))
    current = current.select("doc_id", "source", "lang", CHARS).join(packed, "doc_id").withColumnRenamed("packed", TOKENS)
    found.append(amounts(current, len(stages)))

    def at(step: int, amount: str):
        return F.coalesce(F.sum(F.when(F.col("step") == step, F.col(amount))), F.lit(0))

    steps = range(len(stages) + 1)
    groups = reduce(DataFrame.union, found).groupBy("source", "lang").agg(
        *[at(step, amount).alias(f"{amount}_{step}") for step in steps for amount in AMOUNTS])
    by_stage = [F.struct(F.lit(name).alias("stage"), *[F.col(f"{a}_0").alias(a) for a in AMOUNTS],
                         *[(F.col(f"{a}_{step}") - F.col(f"{a}_{step + 1}")).alias(f"removed_{a}") for a in AMOUNTS])
                for step, (name, _) in enumerate(stages)]
    return groups.select("source", "lang", F.inline(F.array(*by_stage)))
