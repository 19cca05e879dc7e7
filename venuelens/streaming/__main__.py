"""Run the streaming jobs against folders that persist between runs.

    python -m venuelens.streaming ingest --source /feed --out /tables --checkpoints /ckpt
    python -m venuelens.streaming daily-counts --out /tables --checkpoints /ckpt
    python -m venuelens.streaming business-counts --out /tables --checkpoints /ckpt
    python -m venuelens.streaming reject-counts --source /feed --out /tables --checkpoints /ckpt
    python -m venuelens.streaming sessions --source /tips --out /tables --checkpoints /ckpt
    python -m venuelens.streaming checkin-records --source /checkins --data /tables_in \\
        --out /tables --checkpoints /ckpt

By default each job processes everything that has arrived and stops
(rerun it to pick up new files; it resumes from its checkpoint).  With
``--every SECONDS`` it keeps running and processes new files at that pace.
Tables land below ``--out``: ``tips``, ``tip_rejects``, ``tips_per_day``,
``tips_per_business``, ``rejects_per_day``, ``tip_sessions`` and ``checkin_records``.
"""

from __future__ import annotations

import argparse

from venuelens.session import get_spark
from venuelens.sources.tables import load
from venuelens.streaming import INTERVAL_SETTING, checkins, sessions, tip_feed


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=["ingest", "daily-counts", "business-counts",
                                        "reject-counts", "sessions", "checkin-records"])
    parser.add_argument("--source", help="folder the feed or check-in files arrive in")
    parser.add_argument("--glob", help="only files matching this pattern")
    parser.add_argument("--data", help="folder with the business table (checkin-records)")
    parser.add_argument("--out", required=True, help="folder holding the result tables")
    parser.add_argument("--checkpoints", required=True, help="folder for stream checkpoints")
    parser.add_argument("--max-files", type=int, help="files per micro-batch")
    parser.add_argument("--every", type=int, help="keep running, one batch every N seconds")
    args = parser.parse_args(argv)

    spark = get_spark(f"venuelens-stream-{args.job}")
    once = args.every is None
    if not once:
        spark.conf.set(INTERVAL_SETTING, f"{args.every} seconds")
    out, ckpt = args.out.rstrip("/"), args.checkpoints.rstrip("/")
    if args.job == "ingest":
        queries = [
            tip_feed.start_quarantine(spark, args.source, f"{out}/tip_rejects", f"{ckpt}/quarantine",
                                      args.glob, args.max_files, once),
            tip_feed.start_ingest(spark, args.source, f"{out}/tips", f"{ckpt}/ingest", args.glob,
                                  args.max_files, once),
        ]
    elif args.job == "daily-counts":
        queries = [tip_feed.start_daily_counts(spark, f"{out}/tips", f"{out}/tips_per_day",
                                               f"{ckpt}/daily", once)]
    elif args.job == "business-counts":
        queries = [tip_feed.start_business_counts(spark, f"{out}/tips", f"{out}/tips_per_business",
                                                  f"{ckpt}/business", once)]
    elif args.job == "reject-counts":
        queries = [tip_feed.start_reject_counts(spark, args.source, f"{out}/rejects_per_day", f"{ckpt}/reject-counts",
                                                args.glob, args.max_files, once)]
    elif args.job == "sessions":
        queries = [sessions.start_sessions(spark, args.source, f"{out}/tip_sessions", f"{ckpt}/sessions",
                                           args.glob, args.max_files, once)]
    else:
        business = load(spark, args.data, "business")
        queries = [checkins.start_checkin_records(spark, args.source, business,
                                                  f"{out}/checkin_records", f"{ckpt}/records",
                                                  args.glob, args.max_files, once)]
    for query in queries:
        query.awaitTermination()


if __name__ == "__main__":
    main()
