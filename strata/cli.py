"""Command-line entry points for the batch and streaming jobs.

    python -m strata.cli econ-ingest      INPUT_DIR OUTPUT_DIR
    python -m strata.cli econ-workbooks   WORKBOOKS  OUTPUT_DIR
    python -m strata.cli econ-delimited   FILES      OUTPUT_DIR
    python -m strata.cli student-ingest   INPUT_DIR OUTPUT_DIR
    python -m strata.cli lasso-study      INPUT_DIR OUTPUT_DIR [--cutoff 2014]
    python -m strata.cli forest-study     INPUT_DIR OUTPUT_DIR [--cutoff 2014]
    python -m strata.cli growth-outlook   INPUT_DIR OUTPUT_DIR [--cutoff 2014]
    python -m strata.cli consumption-study INPUT_DIR OUTPUT_DIR
    python -m strata.cli pooled-forest    INPUT_DIR OUTPUT_DIR [--cutoff 2014]
    python -m strata.cli pooled-lasso     INPUT_DIR OUTPUT_DIR [--cutoff 2014]
    python -m strata.cli recession-warning INPUT_DIR OUTPUT_DIR [--cutoff 2014]
    python -m strata.cli height-study     INPUT_DIR OUTPUT_DIR
    python -m strata.cli growth-screening INPUT_DIR OUTPUT_DIR
    python -m strata.cli survey-study     INPUT_DIR OUTPUT_DIR [--seed 42]
    python -m strata.cli country-transfer INPUT_DIR OUTPUT_DIR
    python -m strata.cli econ-stream      SOURCE_DIR OUTPUT_DIR [--glob PATTERN] [--continuous]
    python -m strata.cli student-stream   SOURCE_DIR OUTPUT_DIR [--glob PATTERN] [--continuous]
    python -m strata.cli school-counts-stream SOURCE_DIR OUTPUT_DIR [--glob PATTERN] [--continuous]

INPUT_DIR holds one Parquet table per name (``econ_series.parquet``, ``students.parquet``
and so on); WORKBOOKS and FILES are a path or pattern of .xlsx or delimited text files. The session comes from ``spark-submit`` or ``SparkSession.builder``, so
cluster settings (master, memory, ``spark.checkpoint.dir``) are given the usual way.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> dict:
    parser = argparse.ArgumentParser(prog="strata")
    parser.add_argument("job")
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--cutoff", type=int, default=2014)
    parser.add_argument("--seed", type=int, default=42)
    parser.add_argument("--glob", default=None)
    parser.add_argument("--continuous", action="store_true")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"strata-{args.job}").getOrCreate()

    from strata.plans import (
        country_transfer,
        forest_study,
        growth_charts,
        growth_outlook,
        height_queries,
        lasso_study,
        pooled_forest,
        pooled_lasso,
        recession_warning,
        survey_study,
    )
    from strata.sources import econ, survey
    from strata.streaming import jobs

    batch = {
        "econ-ingest": lambda: econ.ingest(spark, args.input, args.output),
        "econ-workbooks": lambda: econ.ingest_workbooks(spark, args.input, args.output),
        "econ-delimited": lambda: econ.ingest_delimited(spark, args.input, args.output),
        "student-ingest": lambda: survey.ingest_students(spark, args.input, args.output),
        "lasso-study": lambda: lasso_study.run_lasso_study(spark, args.input, args.output, args.cutoff),
        "forest-study": lambda: forest_study.run_forest_study(spark, args.input, args.output, args.cutoff),
        "growth-outlook": lambda: growth_outlook.run_growth_outlook(spark, args.input, args.output, args.cutoff),
        "consumption-study": lambda: forest_study.run_consumption_study(spark, args.input, args.output),
        "pooled-forest": lambda: pooled_forest.run_pooled_forest(spark, args.input, args.output, args.cutoff),
        "pooled-lasso": lambda: pooled_lasso.run_pooled_lasso(spark, args.input, args.output, args.cutoff),
        "height-study": lambda: height_queries.run_height_study(spark, args.input, args.output),
        "growth-screening": lambda: growth_charts.run_growth_screening(spark, args.input, args.output),
        "recession-warning": lambda: recession_warning.run_early_warning(spark, args.input, args.output, args.cutoff),
        "country-transfer": lambda: country_transfer.run_country_transfer(spark, args.input, args.output),
        "survey-study": lambda: survey_study.run_survey_study(spark, args.input, args.output, args.seed),
    }
    streams = {
        "econ-stream": jobs.run_econ_vintage_stream,
        "student-stream": jobs.run_student_submission_stream,
        "school-counts-stream": jobs.run_school_response_counts_stream,
    }
    if args.job in batch:
        result = batch[args.job]()
    elif args.job in streams:
        query = streams[args.job](spark, args.input, args.output, glob=args.glob,
                                  available_now=not args.continuous)
        if args.continuous:
            query.awaitTermination()
        result = {"output": args.output}
    else:
        parser.error(f"unknown job {args.job}; choose from {sorted(batch) + sorted(streams)}")
    print(json.dumps(result))
    return result


if __name__ == "__main__":
    main()
