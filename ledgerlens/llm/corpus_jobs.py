"""The corpus jobs as queries ``(spark, folder) -> DataFrame`` over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import language, quality, rules, toxicity
from ledgerlens.llm.collocations import collocations
from ledgerlens.llm.decontaminate import benchmark_hits
from ledgerlens.llm.importance import importance_sample
from ledgerlens.llm.learning import remainder
from ledgerlens.llm.mixing import mixture
from ledgerlens.llm.neighbours import nearest_neighbours
from ledgerlens.llm.pages import extract_main_text
from ledgerlens.llm.passages import passage_report
from ledgerlens.llm.simhash import near_duplicate_groups
from ledgerlens.llm.tables import read_table
from ledgerlens.llm.tokens import count_tokens

_WHITE = r"[ \t-\r]+"

#: Words that tell two kinds of toxic text apart where labels give one overall mark.
INSULTS = ["clown", "idiot", "loser", "moron", "scum"]
CONTEMPT = ["disgusting", "pathetic", "stupid", "trash", "worthless"]
TOXICITY = ["insult", "contempt", "toxic"]


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that an earlier document already has in a run of
    13, and a digest of what is left."""
    found = passage_report(read_table(spark, folder, "documents"), window=13)
    kept = F.trim(F.regexp_replace(F.coalesce("kept_text", F.lit("")), _WHITE, " "))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of each document and the group of near copies it is in."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"), shingle=4, radius=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much benchmark text each document holds, and a digest of the items."""
    found = benchmark_hits(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), window=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, learned from two thirds of the labels; the rest
    is held out to measure by."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(remainder("doc_id", 3) != 1)
    model = quality.train(docs, labels, "quality", metadata=["n_chars"])
    scores = quality.quality_score(docs, model, metadata=["n_chars"])
    return scores.select("doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_chain(spark: SparkSession, folder: str) -> list[toxicity.Link]:
    """The chain insult, contempt, toxic, learned from labelled documents."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    has = lambda words: F.col("text").rlike(r"(?i)\b(" + "|".join(words) + r")\b")
    kinds = docs.select("doc_id", has(INSULTS).alias("insults"), has(CONTEMPT).alias("contempts"))
    marked = labels.join(kinds, "doc_id").select(
        "doc_id", (F.col("insults") & (F.col("toxic") == 1)).cast("int").alias("insult"), (F.col("contempts") & (F.col("toxic") == 1)).cast("int").alias("contempt"), "toxic"
    )
    return toxicity.train(docs, marked, TOXICITY)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of insults, contempt and toxic text in each document, and the
    verdict at even odds."""
    scores = toxicity.toxicity(read_table(spark, folder, "documents"), toxicity_chain(spark, folder), TOXICITY)
    return scores.withColumn("is_toxic", F.col("toxic") >= 0.5)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Form statistics of each document and whether it is kept: fixed base rules
    first, then trees learned from the quality labels."""
    docs = read_table(spark, folder, "documents")
    found = rules.apply_rules(docs, rules.train(docs, read_table(spark, folder, "labels"), "quality"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("score") >= 0.5)).alias("kept"), "score",
    )


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of those whose
    language is known; the rest is held out to measure by."""
    docs = read_table(spark, folder, "documents")
    trees = language.train(docs.where(remainder("doc_id", 4) != 2))
    return language.identify(docs, trees).select("doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Size and tokens of each document, and whether it exceeds a context of 1024."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, folder, "documents"), tokenizer).withColumn("over_limit", F.col("n_tokens") > 1024)


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of each web page as plain text."""
    found = extract_main_text(read_table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def mixture_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Weight, probability and draw of each document in a training mixture."""
    return mixture(read_table(spark, folder, "documents"))


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn by how much they resemble the benchmark
    texts; the rest without a rank."""
    drawn = importance_sample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(read_table(spark, folder, "documents"), least=100, top=2000)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
