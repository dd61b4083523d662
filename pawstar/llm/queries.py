"""Jobs over a folder of corpus tables, one for each operator of this package.

Each takes ``(spark, folder)``, reads whole tables (``documents``, ``embeddings``,
``pages`` or ``labels`` as ``<name>.parquet``) and returns a compact account of what
its operator produced: counts and checksums instead of texts.  Vocabulary files are
looked up in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawstar.llm import alignment, bit_codes, html_text, mixing, packing, phrases, quality, sharding, simhash, suffix_dedup, token_files, toxicity, vector_search
from pawstar.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def remove_repeated_passages(spark: SparkSession, folder: str, length: int = 400) -> DataFrame:
    """Per document, how much of its text is part of a passage of ``length`` bytes or
    more that occurs elsewhere too, and a checksum of what remains."""
    docs = _table(spark, folder, "documents")
    found = suffix_dedup.repeated_passages(docs, length).select(
        "key",
        F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("removed"),
        F.size("spans").cast("long").alias("spans"),
        F.sha2("kept", 256).alias("kept"),
    )
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    whole = docs.select("doc_id", suffix_dedup.text_key().alias("key"), F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("all"))
    return whole.join(found.dropDuplicates(["key"]), "key", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("spans", F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("kept", "all").alias("kept_sha256"),
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut into sequences of power-of-two lengths up to 2048 ids."""
    packed = packing.pack(_table(spark, folder, "documents"), _vocabulary("word_bpe_49k.json"), end_id=1)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset")
    )


def mix_to_weights(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes of each document."""
    counts = mixing.mix_counts(_table(spark, folder, "documents"))
    return counts.withColumn("_row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("repeats")))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies") + F.col("part")).alias("taken"), "source", "copies", "part"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the largest inner product with every hundredth vector,
    after scaling components by 1024 and rounding down, which makes scores exact."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = _table(spark, folder, "embeddings").where(finite).select("vec_id", scaled.alias("vector"))
    found = vector_search.best_matches(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)
    return found.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The counts behind the quality rules, and whether each document passes them."""
    counted = quality.measures(_table(spark, folder, "documents"))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return counted.select(*columns, (~quality.passes(quality.BASE_RULES)).alias("base_failed"), quality.passes().alias("kept"))


def write_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as bit-packed token files, read back and summed up."""
    files = scratch_path(spark, "tokens")
    token_files.write_token_files(_table(spark, folder, "documents"), files, _vocabulary("byte_bpe_50k.json"), end_id=0, vocabulary_size=50257)
    return token_files.read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def find_toxic(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a lexicon learned from two thirds of the labels;
    the last third is held out, by a checksum of the id."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    lexicon = toxicity.learn_lexicon(toxicity.labelled_sample(docs, labels, ~held_out))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), lexicon)
    return scored.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"),
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id among its near-duplicates."""
    groups = simhash.near_duplicate_groups(_table(spark, folder, "documents"), shingle=3, radius=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def shuffle_into_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document goes when all are shuffled into 24 shards of equal counts."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = sharding.assign_shards(rows, ["doc_id", "text_crc32", "size"], shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page, laid out in lines, lists and aligned tables."""
    return html_text.extract_text(_table(spark, folder, "pages"))


def align_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in each document, and how usual
    those correspondences are in the whole corpus."""
    found = alignment.align(_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.json"), _vocabulary("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The two thousand phrases of each language whose words keep together best."""
    return phrases.collocations(_table(spark, folder, "documents"), most=2000, least=30)


def find_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty vectors with the largest inner product with every twentieth vector."""
    index = bit_codes.build_index(_table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector")))
    return bit_codes.nearest(index, index.where(F.col("vec_id") % 20 == 0), k=20)
