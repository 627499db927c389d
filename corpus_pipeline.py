"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and processes the
full output of the previous stage. Every stage except the last returns the ``documents`` columns and passes extra
columns through unchanged, regardless of their names. No stage truncates text, and empty input yields empty output.

    spark-submit --conf spark.checkpoint.dir=hdfs:///checkpoints corpus_pipeline.py hdfs:///corpus hdfs:///packed
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstats.llm import mixing, packing, quality, queries, secret_scan, simhash
from shelfstats.llm.secret_examples import generate_synthetic_findings
from shelfstats.llm.tokens import tokenize_documents
from shelfstats.session import build_session
from shelfstats.sources import files
from shelfstats.sources.folder import table_path
from shelfstats.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the ``labels`` table in ``sf_dir``.

    If that table is missing or has no labels, all documents are kept. Null text is scored as an empty string, and
    duplicate rows get the same prediction.
    """
    return quality.filter_by_quality(docs, _quality_model(spark, docs, sf_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id (nulls last) per near-duplicate group. Null and blank texts form one group."""
    return simhash.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute ``n_chars`` for the modified texts.

    All rows are preserved, including duplicates, and null text stays null.
    """
    return secret_scan.mask_secrets(
        docs, secret_scan.train_secret_filter(generate_synthetic_findings(spark))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights; each document appears zero to three times with its original id.

    Sampling is based on the quality score. The classifier is trained on the ``documents`` table in ``sf_dir``, because
    ``docs`` has no low-quality examples left. A null source is treated as its own source, null text counts as zero
    words, and duplicate rows are sampled individually.
    """
    has_corpus = files.exists(spark, table_path(sf_dir, "documents"))
    model = _quality_model(
        spark,
        queries.read_corpus_table(spark, sf_dir, "documents") if has_corpus else docs,
        sf_dir,
    )
    return mixing.mix_documents(
        docs,
        queries.SOURCE_WEIGHTS,
        quality=quality.make_quality_scorer(docs, model)("text"),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack ``docs``, returning one row per document piece with its token ``ids`` and sequence position.

    Rows with the same id and text are tokenized once, get a zero-based ``copy`` index, and never share a sequence.
    Null text yields only the end token. Other columns are ignored.
    """
    doc_counts = docs.groupBy("doc_id", "text").agg(
        F.count("*").cast("int").alias("copies")
    )
    pieces = tokenize_documents(
        doc_counts.select(F.struct("doc_id", "copies").alias("doc_id"), "text")
    )
    copy_index = F.explode(F.sequence(F.lit(0), F.col("doc_id.copies") - 1)).alias(
        "copy"
    )
    pieces = pieces.select(
        "doc_id.doc_id",
        copy_index,
        "piece",
        "start",
        "length",
        "ids",
        F.crc32("ids").alias("ids_crc32"),
    )
    return packing.pack_pieces(pieces, apart="copy")


def _quality_model(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> quality.QualityModel:
    if files.exists(spark, table_path(sf_dir, "labels")):
        return quality.train_quality(docs, queries.read_training_labels(spark, sf_dir))
    return quality.train_quality(
        docs, docs.select("doc_id", F.lit(1).alias("quality")).limit(0)
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_copies),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing intermediate results as Parquet."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    packing.assemble_sequences(
        run(build_session("corpus-pipeline"), args.corpus)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
