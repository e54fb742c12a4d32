"""Command line: run a job of the retention pipeline over a folder of tables.

    python -m plateau clean   SOURCE OUT   cleaning job (quarantine, history, cleaned)
    python -m plateau clean-csv SOURCE OUT cleaning job from and to CSV
    python -m plateau panel   SOURCE OUT   labelled churn panel
    python -m plateau profile SOURCE OUT   churn summaries and imputed panel
    python -m plateau fit     SOURCE OUT   final model and hold-out scores
    python -m plateau select  SOURCE OUT   feature ranking and feature-count curve
    python -m plateau refresh SOURCE OUT   yearly refresh: clean, panel, model, scores
    python -m plateau stream  LANDING OUT  entry stream over landed export files

SOURCE holds meet_entries.parquet, class_rules.parquet and record_totals.parquet;
for clean-csv, meet_entries.csv and class_rules.csv (each a file or a folder of files).
"""

from __future__ import annotations

import argparse
import json

from plateau.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="plateau", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=["clean", "clean-csv", "panel", "profile", "fit", "select",
                                        "refresh", "stream"])
    parser.add_argument("source")
    parser.add_argument("out")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--refit", action="store_true", help="refresh: refit the model")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    from plateau.plans import cleaning, modelling, panel, profiling, refresh
    from plateau.sources import csv, tables
    from plateau.streaming import entries
    if args.job == "clean":
        result = cleaning.run_cleaning_job(spark, args.source, args.out)
    elif args.job == "clean-csv":
        rules = csv.read_csv(spark, f"{args.source}/class_rules.csv", tables.CLASS_RULES_SCHEMA)
        cleaning.run_csv_cleaning_job(spark, f"{args.source}/meet_entries.csv", rules, args.out)
        result = {name: f"{args.out}/{name}" for name in ("quarantine", "entry_history", "cleaned")}
    elif args.job == "panel":
        result = {"panel": panel.run_panel_job(spark, args.source, args.out)}
    elif args.job == "profile":
        result = profiling.run_profiling_job(spark, args.source, args.out)
    elif args.job == "fit":
        result = modelling.run_fit_job(spark, args.source, args.out)
    elif args.job == "select":
        result = modelling.run_selection_job(spark, args.source, args.out)
    elif args.job == "refresh":
        result = refresh.run_annual_refresh(spark, args.source, args.out, refit=args.refit)
    else:
        entries.start_entry_stream(spark, args.source, args.out).awaitTermination()
        result = {"history": f"{args.out}/history"}
    print(json.dumps(result, indent=2))


if __name__ == "__main__":
    main()
