"""Turn raw documents into packed training sequences: quality filtering, two deduplication passes, mixing and packing.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes the full output
of the previous stage. All stages but the last return the ``documents`` schema and drop any extra columns. Empty
input produces empty output at every stage.

``run`` returns the result as a DataFrame. ``run_pipeline``, which backs the CLI, checkpoints each stage's output
to a directory so that an interrupted run can resume.
"""

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from samplelake.llm import mixing, quality, queries, simhash, suffix_dedup
from samplelake.session import build_session
from samplelake.sources.folders import Folder
from samplelake.sources.scratch import materialize, scratch_scope

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects, which includes null texts and texts without words."""
    docs = docs.select(DOCUMENT_COLUMNS)
    return quality.drop_rejected(
        docs,
        queries.quality_scores(
            docs, queries.read_corpus_table(spark, sf_dir, "labels")
        ),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Texts without words form a single cluster."""
    return simhash.drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in a document with a lower id, drop emptied documents and recompute ``n_chars``."""
    deduped_df = suffix_dedup.remove_repeats(
        docs.select(DOCUMENT_COLUMNS), queries.REPEAT_BYTES
    )
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights. Copies keep their id; texts without words are dropped."""
    docs = docs.select(DOCUMENT_COLUMNS)
    weights = mixing.cycled_weights(docs, queries.SOURCE_WEIGHTS)
    return mixing.mix_documents(docs, weights, queries.MIX_VOLUME, queries.MAX_COPIES)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack each row, including copies. Return one row per piece with its ids and position."""
    return queries.packed_pieces(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each result as Parquet in the shared directory."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run_pipeline(spark: SparkSession, corpus: str, output: str) -> dict[str, dict]:
    """Write each stage's table under ``output`` and return its ``location`` and ``rows``, keyed by stage name.

    A stage writes to a new directory and then commits a ``<stage>.json`` manifest pointing to it. Stages with a
    manifest are skipped, so an interrupted run loses only the stage in progress, whose partial output is left in
    place but never read. Intermediate tables are removed when each stage ends. A changed corpus needs a new ``output``.

    Raises:
        ValueError: If ``output`` contains checkpoints from a different corpus directory.
    """
    output_dir, report = Folder.at(spark, output), {}
    docs = queries.read_corpus_table(spark, corpus, "documents")
    for name, stage in STAGES:
        if not output_dir.exists(manifest_file := f"{name}.json"):
            table = output_dir.new_name(f"{name}-")
            with scratch_scope(spark):
                stage(spark, docs, corpus).write.parquet(output_dir.uri_of(table))
            with output_dir.workspace() as workspace:
                output_dir.put_if_absent(
                    workspace,
                    manifest_file,
                    json.dumps({"corpus": corpus, "table": table}).encode(),
                )
        manifest = json.loads(b"".join(output_dir.chunks(manifest_file)))
        if manifest["corpus"] != corpus:
            raise ValueError(
                f"{output} holds the stages of another corpus, {manifest['corpus']}"
            )
        docs = spark.read.parquet(location := output_dir.uri_of(manifest["table"]))
        report[name] = {"location": location, "rows": docs.count()}
    return report


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and print each stage's location and row count as JSON."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack documents for training."
    )
    parser.add_argument(
        "--input",
        required=True,
        help="the folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the folder for the stages' tables; a rerun continues there",
    )
    args = parser.parse_args(argv)
    print(
        json.dumps(
            run_pipeline(build_session("corpus pipeline"), args.input, args.output)
        )
    )


if __name__ == "__main__":
    main()
