"""Queries that run each operator on a full dataset with production settings and return auditable summary columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, octet_length, sha2

from shoptrail.llm import (
    byte_bpe,
    packing,
    search,
    sharding,
    substring_dedup,
    suffix_dedup,
    token_files,
    toxicity,
)
from shoptrail.llm.corpus import read_table, select_texts
from shoptrail.llm.jaccard_join import JaccardJoin
from shoptrail.llm.repeats import total_span_length
from shoptrail.llm.tokenizing import token_count, tokenize, vocabulary_path
from shoptrail.sources.folders import new_work_folder

SHARDS = 24
SEQUENCE_TOKENS = 4096
VECTOR_SCALE = 256
QUERY_ID_DIVISOR = 50
NEIGHBOURS = 5

NEAREST_VECTORS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor({VECTOR_SCALE} * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % {QUERY_ID_DIVISOR} = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= {NEIGHBOURS}
"""


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip the corpus through token files and return each document's offset, token count and checksum."""
    folder = new_work_folder(spark, "tokens")
    tokenizer_path = vocabulary_path("byte_bpe_50k.json")
    token_files.write_token_files(
        read_table(spark, sf_dir, "documents"), folder, tokenizer_path, end_id=0
    )
    stored = token_files.read_token_files(spark, folder)
    return stored.select(
        "doc_id",
        "start",
        token_count().alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def repeated_byte_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes covered by duplicate 400-byte substrings and hash the remaining text.

    The last three columns report the same metrics when shorter passages of over 50 words are also removed.
    """
    deduped = suffix_dedup.repeated_passages(read_table(spark, sf_dir, "documents"))
    span_stats = total_span_length().alias("n_removed"), F.size("spans").cast(
        "long"
    ).alias("n_spans")
    passage_stats = total_span_length("passages").alias("n_passage_bytes"), F.size(
        "passages"
    ).cast("long").alias("n_passages")
    kept_digest = sha2("kept", 256).alias("kept_sha256")
    trimmed_digest = sha2("trimmed", 256).alias("trimmed_sha256")
    return deduped.select(
        "doc_id", "n_bytes", *span_stats, kept_digest, *passage_stats, trimmed_digest
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction and holdout flag."""
    docs = read_table(spark, sf_dir, "documents")
    scores = train_toxicity_model(docs, sf_dir).score(docs)
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def train_toxicity_model(docs: DataFrame, sf_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labels in ``sf_dir``, holding out a quarter for evaluation."""
    return toxicity.train(
        docs, read_table(docs.sparkSession, sf_dir, "labels").filter(~_is_held_out())
    )


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip the corpus through shard files and return each document's shard, slot, size and checksum.

    The size is the text length in bytes plus 8 bytes for the id.
    Shards are balanced by ``rows``, so ``grown_shard`` (a row's assignment after adding one shard) is always null.
    """
    size = octet_length("text").cast("long") + 8
    checksum = crc32(col("text").cast("binary"))
    texts = select_texts(read_table(spark, sf_dir, "documents"))
    audit_cols = {"size": size, "text_crc32": checksum}
    folder = new_work_folder(spark, "shards")
    assigned = sharding.assign_shards(
        texts.withColumns(audit_cols), ["doc_id", *audit_cols], SHARDS
    ).drop(*audit_cols)
    sharding.write_shards(assigned, folder)
    stored = spark.read.schema(assigned.schema).parquet(folder).withColumns(audit_cols)
    strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return stored.select(
        "doc_id", *audit_cols, strategy, "shard", "slot", grown_shard, "row_number"
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each id divisible by 50, return the five other vectors with the highest inner product after quantization."""
    vector = search.quantize(col("embedding"), VECTOR_SCALE).alias("vector")
    vectors = read_table(spark, sf_dir, "embeddings").select("vec_id", vector)
    return search.top_inner_products(
        vectors.filter(col("vec_id") % QUERY_ID_DIVISOR == 0), vectors, NEIGHBOURS
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training sequence and offset of every document piece."""
    return packing_layout(read_table(spark, sf_dir, "documents"))


def packing_layout(docs: DataFrame) -> DataFrame:
    """Pack the documents and return their pieces with a checksum in place of the token ids."""
    return packing.pack(_token_pieces(docs).drop("ids"), SEQUENCE_TOKENS)


def packed_tokens(docs: DataFrame) -> DataFrame:
    """Pack the documents and return their pieces with both the token ``ids`` and their checksum."""
    return packing.pack(_token_pieces(docs), SEQUENCE_TOKENS)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents, linking pairs whose 5-word shingles have a Jaccard similarity of at least 80%."""
    return JaccardJoin().components(read_table(spark, sf_dir, "documents"))


def repeated_word_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by previously seen 20-word windows and hash the remaining text."""
    deduped = substring_dedup.repeated_words(read_table(spark, sf_dir, "documents"))
    return deduped.select(
        "doc_id",
        "n_words",
        total_span_length().alias("n_removed"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def byte_bpe_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document and return digests of the token ids and the decoded bytes."""
    ranks_path = vocabulary_path("byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.round_trip(read_table(spark, sf_dir, "documents"), ranks_path)
    digests = sha2("ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return decoded.select("doc_id", token_count().alias("n_tokens"), *digests)


def _token_pieces(docs: DataFrame) -> DataFrame:
    pieces = packing.split_into_pieces(
        tokenize(docs, vocabulary_path("word_bpe_49k.json"), end_id=1), SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
