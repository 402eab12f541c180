"""The library's training-data jobs over a folder of Parquet tables, with production
parameters. Each takes a session and the folder and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wholesail.llm.alignment import align_tokens
from wholesail.llm.bpe import decode_documents, encode_documents
from wholesail.llm.embedding_dedup import similar_vectors
from wholesail.llm.fill_middle import fill_in_middle, restored
from wholesail.llm.language import identify_language, train_on
from wholesail.llm.line_dedup import drop_common_lines
from wholesail.llm.nearest import nearest_neighbours
from wholesail.llm.packing import pack_documents
from wholesail.llm.secrets import KINDS, count_spans, with_secret_spans, written_spans
from wholesail.llm.simhash import near_duplicates
from wholesail.llm.suffix_dedup import remove_repeats
from wholesail.llm.token_files import read_token_files, write_token_files
from wholesail.llm.tokens import read_definition, tokenizer_path
from wholesail.llm.toxicity import learn_lexicon, score_toxicity
from wholesail.session import new_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces packed into sequences of 2048 tokens."""
    return pack_documents(table(spark, folder, "documents"), read_definition(tokenizer_path("byte_bpe_50k.json")))


def round_trip_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    definition = read_definition(tokenizer_path("byte_bpe_50k.json"))
    decoded = decode_documents(encode_documents(table(spark, folder, "documents"), definition), definition)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids to token files and check them as read back."""
    path = new_folder(spark, "token-files")
    write_token_files(table(spark, folder, "documents"), read_definition(tokenizer_path("word_bpe_49k.json")), 1, path)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of the documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a network trained on four fifths of the labels."""
    docs = table(spark, folder, "documents")
    net = train_on(docs.where(~held_out()))
    return identify_language(docs, net).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, by a lexicon learned from four fifths of the labels."""
    docs = table(spark, folder, "documents")
    lexicon = learn_lexicon(docs, table(spark, folder, "labels").where(~held_out()))
    return score_toxicity(docs, lexicon).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and its group of near copies."""
    found = near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's links and group among those of its label at a cosine of 0.93 or more."""
    return similar_vectors(table(spark, folder, "embeddings"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document: counts and digest of the known forms, and all spans."""
    spans = F.col("secret_spans")
    known = F.filter(spans, lambda s: s["kind"] < KINDS.index("random"))
    counts = [count_spans(spans, kind).alias(f"n_{kind}") for kind in KINDS[:3]]
    return with_secret_spans(table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", *counts, F.sha2(written_spans(known), 256).alias("base_sha256"), written_spans(spans).alias("spans"))


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur elsewhere."""
    return remove_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary match in every document."""
    with open(tokenizer_path("piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    found = align_tokens(table(spark, folder, "documents"), read_definition(tokenizer_path("byte_bpe_50k.json")), model)
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the long lines that stand in five or more."""
    return drop_common_lines(table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def fill_in_middle_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, and the text restored from it."""
    made = fill_in_middle(table(spark, folder, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(restored().cast("binary"), 256).alias("restored_sha256"))
