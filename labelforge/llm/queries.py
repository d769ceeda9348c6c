"""Jobs over the corpus tables: each reads its table whole and applies one operator to it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelforge.llm.aliases import judge_urls
from labelforge.llm.collocations import collocations
from labelforge.llm.exact_copies import exact_copies
from labelforge.llm.mixing import mix_to_targets
from labelforge.llm.near_copies import near_copy_classes
from labelforge.llm.packing import pack, token_pieces
from labelforge.llm.passages import remove_repeated_passages
from labelforge.llm.personal_data import KINDS, find_personal_data, train_spans
from labelforge.llm.token_alignment import align_tokens
from labelforge.llm.token_counts import count_tokens
from labelforge.llm.toxicity import score_toxicity, train_toxicity
from labelforge.llm.vector_search import greatest_products

#: Shares of the tokens wanted of each source, language and topic; unlisted ones keep theirs.
TARGETS = {
    "source": {f"src{i}": 0.05 for i in range(20)} | {"other": None},
    "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15, "other": None},
    "topic": {"prose": 0.80, "legal": 0.08, "contacts": 0.07, "tables": 0.05},
}

URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))

SEQUENCE_TOKENS = 4096


def tokenizer_file(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def tokenizer_json() -> str:
    """The tokenizer that TOKENIZER_DIR provides for training."""
    return tokenizer_file("word_bpe_49k.json").decode()


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents a mix with the wanted shares of sources, languages and topics takes."""
    mixed = mix_to_targets(table(spark, data_dir, "documents"), TARGETS)
    return mixed.select("doc_id", "source", "lang", "mix_topic", "mix_tokens", "mix_probability", "mix_selected")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats 35 words found elsewhere, and a digest of what is left."""
    left = remove_repeated_passages(table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by what its aliases are."""
    return judge_urls(table(spark, data_dir, "pages"), URL_RULES)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; every fourth document's label is held out."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = table(spark, data_dir, "labels").where(~held_out).select("doc_id", "toxic")
    model = train_toxicity(docs, labels)
    scored = score_toxicity(docs.select("doc_id", "text", "lang"), model)
    predicted = (F.col("toxicity") >= 0.3).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), predicted, "is_toxic")


def copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stands for each group of texts that are equal but for white space."""
    return exact_copies(table(spark, data_dir, "documents"), hash_all=True)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return near_copy_classes(table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the training sequences."""
    pieces = token_pieces(table(spark, data_dir, "documents"), tokenizer_json(), SEQUENCE_TOKENS)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), SEQUENCE_TOKENS)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers of every document."""
    docs = table(spark, data_dir, "documents")
    found = find_personal_data(docs, train_spans(docs))

    def number_of(kind: str):
        return F.size(F.filter("certain", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def listed(column: str):
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return found.select("doc_id", *map(number_of, KINDS), F.sha2(listed("certain"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding, by inner product of whole numbers."""
    vectors = table(spark, data_dir, "embeddings")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    found = greatest_products(vectors.where(finite).select("vec_id", whole.alias("embedding")), F.col("vec_id") % 50 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed a context of 1,024 tokens."""
    counted = count_tokens(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json").decode())
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    files = tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model")
    return align_tokens(table(spark, data_dir, "documents"), *files)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(table(spark, data_dir, "documents"))
