"""From raw documents to token files for training, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` is the directory containing ``documents.parquet`` and ``benchmark.parquet``. Every stage
but the last returns rows of ``docs`` with all columns preserved, regardless of their names. Ids may
be null or duplicated, texts are never truncated, and empty input produces empty output.
"""

import argparse
import logging
from collections.abc import Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ridetide.llm.decontamination import find_benchmark_matches, drop_contaminated
from ridetide.llm.execution import stored_steps
from ridetide.llm.language_id import fit_language_identifier, drop_rejected
from ridetide.llm.mixing import plan_mix
from ridetide.llm.near_duplicates import deduplicate_by_class, cluster_near_duplicates
from ridetide.llm.phrase_index import write_postings
from ridetide.llm.queries import cycling_weights, read_table, token_checksums
from ridetide.session import build_session, temporary_folder
from ridetide.sources.files import Folder

log = logging.getLogger("corpus_pipeline")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match no language labeled in ``docs``.

    Unlabeled rows are classified like any other row.
    """
    return drop_rejected(docs, fit_language_identifier(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per cluster.

    Identical rows count as duplicates, as do all null and empty texts.
    """
    return deduplicate_by_class(docs, cluster_near_duplicates(docs))


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing ten consecutive words of a benchmark item, or all of a shorter one.

    Null and empty texts are kept.
    """
    with temporary_folder(spark, "index") as index_dir:
        postings = write_postings(docs, f"{index_dir}/postings")
        matches = find_benchmark_matches(
            postings, read_table(spark, sf_dir, "benchmark"), slop=0
        )
        return drop_contaminated(docs, matches)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to three times) to match each source's target weight.

    A null source is treated as its own source. Texts with no words are dropped.
    """
    return plan_mix(docs, cycling_weights).apply(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token files, then read back doc_id, start, n_tokens and ids_crc32 for each row.

    Duplicate documents are written once per occurrence; a null or empty text yields only the
    end-of-document token.
    """
    return token_checksums(docs, folder)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_quotes),
    ("mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, token_folder: str | None = None) -> DataFrame:
    """Run all stages on the documents, materializing each intermediate result as Parquet.

    A stage's table is deleted once the next is written, so at most two exist at a time. Token files
    are written to ``token_folder``; if it is omitted, they only last until the application ends.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, output_stage) = STAGES
    if token_folder:
        output_stage = partial(output_stage, folder=token_folder)
    with ExitStack() as stack:
        for name, stage in filter_stages:
            with stack.pop_all():
                materialize = stack.enter_context(stored_steps(spark))
                docs = materialize(stage(spark, docs, sf_dir))
            log.info("%s left %d documents", name, docs.count())
        return output_stage(spark, docs, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and log the document count after each stage."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("tokens", help="a new folder for the token files")
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session()
    # Fail fast: the last stage also rejects this folder, but only after all other stages have run.
    if Folder(spark, args.tokens).exists("manifest"):
        parser.error(f"{args.tokens} already holds token files")
    checksums = run(spark, args.tables, args.tokens)
    totals = checksums.selectExpr("count(*)", "nvl(sum(n_tokens), 0)").first()
    log.info("read back %d documents of %d tokens", *totals)


if __name__ == "__main__":
    main()
