"""Command line for the text-report jobs.

    python -m kinship.cli users_with_friends --input DIR --output OUT
    python -m kinship.cli mutual_friends_report --input DIR --output OUT --a 3 --b 25
    python -m kinship.cli pair_combined_friends_report --input DIR --output OUT --a 3 --b 25
    python -m kinship.cli zip_directory --input DIR --output OUT
    python -m kinship.cli top_first_names_by_age --input DIR --output OUT [--as-of D] [--k 20]
    python -m kinship.cli top_users_by_friend_age --input DIR --output OUT [--as-of D] [--k 20]
    python -m kinship.cli top_user_details --input DIR --output OUT
    python -m kinship.cli average_friend_age --input DIR --output OUT [--as-of D]
    python -m kinship.cli friend_zips_report --friends DIR --users DIR --output OUT --a 3 --b 25

``--input`` is a folder holding the raw tables as ``<name>.parquet``.  Instead,
``--friends``, ``--users`` and ``--scores`` name folders of landed text files;
``--scores`` takes the output of an earlier ``average_friend_age``.  The output folder must not exist yet; the job fails rather than overwrite it.
"""

from __future__ import annotations

import argparse

from kinship.plans import ages, pairs, reports
from kinship.session import build_session, work_dir
from kinship.sources.lines import save_landed_text


def _run(args: argparse.Namespace) -> None:
    spark = build_session(app=f"kinship-{args.job}", master=args.master)
    folders = {table: getattr(args, name) for name, table in TEXT_FOLDERS.items() if getattr(args, name)}
    if folders:
        args.input = work_dir(spark, "landed")
        save_landed_text(spark, folders, args.input)
    if args.job == "users_with_friends":
        reports.save_users_with_friends(spark, args.input, args.output)
    elif args.job == "zip_directory":
        reports.save_zip_directory(spark, args.input, args.output)
    elif args.job == "mutual_friends_report":
        pairs.save_report(pairs.mutual_friends_report(spark, args.input, args.a, args.b), args.output)
    elif args.job == "pair_combined_friends_report":
        pairs.save_report(pairs.pair_combined_friends_report(spark, args.input, args.a, args.b),
                          args.output)
    elif args.job == "top_first_names_by_age":
        ages.save_top_first_names_by_age(spark, args.input, args.output, args.as_of, args.k)
    elif args.job == "top_users_by_friend_age":
        ages.save_top_users_by_friend_age(spark, args.input, args.output, args.as_of, args.k)
    elif args.job == "top_user_details":
        ages.save_top_user_details(spark, args.input, args.output)
    elif args.job == "average_friend_age":
        ages.save_average_friend_age(spark, args.input, args.output, args.as_of)
    elif args.job == "friend_zips_report":
        pairs.save_friend_zips_report(spark, args.input, args.output, args.a, args.b)


JOBS = ["users_with_friends", "zip_directory", "mutual_friends_report",
        "pair_combined_friends_report", "top_first_names_by_age", "top_users_by_friend_age",
        "top_user_details", "average_friend_age", "friend_zips_report"]
PAIR_JOBS = ["mutual_friends_report", "pair_combined_friends_report", "friend_zips_report"]
TEXT_FOLDERS = {"friends": "friend_lists", "users": "profile_lines", "scores": "score_lines"}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="kinship")
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--input", help="folder holding the raw tables")
    for name, table in TEXT_FOLDERS.items():
        parser.add_argument(f"--{name}", help=f"folder of text files to read as {table} instead")
    parser.add_argument("--output", required=True, help="new folder for the text lines")
    parser.add_argument("--a", help="first user id (pair reports)")
    parser.add_argument("--b", help="second user id (pair reports)")
    parser.add_argument("--as-of", dest="as_of", help="date ages are computed on (default today)")
    parser.add_argument("--k", type=int, default=20, help="number of ranked rows")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    args = parser.parse_args(argv)
    if bool(args.input) == any(getattr(args, name) for name in TEXT_FOLDERS):
        parser.error("name either --input or text folders")
    if args.job in PAIR_JOBS and (args.a is None or args.b is None):
        parser.error("--a and --b are required for pair reports")
    _run(args)


if __name__ == "__main__":
    main()
