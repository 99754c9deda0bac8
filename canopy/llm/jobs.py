"""The operators of this package, applied to the tables of a corpus folder.

Each job takes ``(spark, source)``, where ``source`` holds the tables as Parquet, runs over
its whole table and returns one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm import (
    alignment, classifier, document_totals, fingerprints, jaccard, licences, mixing, neighbours, packing, resampling, spans, tokenfiles,
    toxicity,
)
from canopy.llm.shared import shared_folder
from canopy.llm.tokens import tokenizer_path
from canopy.sources.tables import read_table


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group all documents linked by a Jaccard similarity of 0.75 or more over five-word
    shingles; copies and near copies share a ``component_id``."""
    return jaccard.similar_documents(read_table(spark, source, "documents"))


def token_files(spark: SparkSession, source: str) -> DataFrame:
    """Encode all documents to seekable token files and report on what they hold: each
    document's place, number of ids and checksum, read back from the files."""
    folder = shared_folder(spark, "token-files")
    manifest = tokenfiles.write_token_files(read_table(spark, source, "documents"), folder, tokenizer_path(), end=1)
    return tokenfiles.read_token_files(manifest).select(
        F.col("key").alias("doc_id"), "start",
        F.expr("length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"),
    )


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Fingerprint every document, and measure how alike it stays to itself when its last
    quarter changes and how alike it is to the next document."""
    return fingerprints.compare_with_edits(read_table(spark, source, "documents"))


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Cut every passage of 35 words or more that occurs more than once in all documents, and
    report how many words each document loses and the checksum of what it keeps."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    return spans.remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


#: Tokenizer files of the versions that the collection's documents are counted with.
TOKENIZER_VERSIONS = {"t1": "word_bpe_49k.json", "t2": "byte_bpe_50k.json", "t3": "byte_bpe_50k.json"}


def changed_document_totals(spark: SparkSession, source: str) -> DataFrame:
    """Token counts by source, language and tokenizer version of the documents that
    ``document_changes`` leaves, its batches applied one after the other."""
    changes, folder = read_table(spark, source, "document_changes"), shared_folder(spark, "document-totals")
    files = {version: tokenizer_path(name) for version, name in TOKENIZER_VERSIONS.items()}
    for (batch,) in sorted(changes.select("batch_no").distinct().collect()):
        document_totals.apply_changes(spark, folder, batch, changes.where(F.col("batch_no") == batch), files)
    return document_totals.document_totals(spark, folder)


def licence_notices(spark: SparkSession, source: str) -> DataFrame:
    """The licence notices in every document."""
    return licences.scan_licences(read_table(spark, source, "documents"))


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding, by inner product."""
    return neighbours.nearest_neighbours(read_table(spark, source, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def packed_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Pack all documents into sequences of 4096 ids; one row per piece of a document."""
    return packing.pack_documents(read_table(spark, source, "documents"), tokenizer_path(), end=2, length=4096)


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for quality with a network trained on labelled documents outside
    fold 0; a document is predicted good from 0.3 on."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    network = classifier.fit(docs, read_table(spark, source, "labels"))
    return classifier.score_documents(docs, network).select(
        "doc_id", (classifier.fold("doc_id") == 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """How often each document is taken when sources are mixed 5 : 2 : 1 in turn by words."""
    docs = read_table(spark, source, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs, mixing.word_count("text")).select(
        "doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"), (F.col("mix_size") * F.col("mix_copies")).alias("taken"),
    )


def resampled_documents(spark: SparkSession, source: str) -> DataFrame:
    """Draw the twentieth of all documents that looks most like the benchmark texts: every
    document's weight, score and, if it is drawn, rank."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    return resampling.resample(docs, read_table(spark, source, "benchmark")).select("doc_id", "n_features", "weight", "score", "rank")


def aligned_tokens(spark: SparkSession, source: str) -> DataFrame:
    """How a byte-level BPE and a SentencePiece vocabulary cut every document, and how usual its
    pairs of overlapping tokens are in all documents."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    return alignment.align_documents(docs, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for toxicity with a factorization machine trained on labelled
    documents outside fold 2 of 4; a document is predicted toxic from 0.3 on. Texts are
    scored as :func:`~canopy.llm.classifier.score_documents` does for any model."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    held_out = classifier.fold("doc_id", 4) == 2
    machine = toxicity.fit(docs, read_table(spark, source, "labels"), ~held_out)
    return classifier.score_documents(docs, machine).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )
