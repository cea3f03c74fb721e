"""Command line: run batch jobs, or start a streaming service.

    python -m fleetpulse list
    python -m fleetpulse run current_positions --tables /data/fleet --out /results/positions
    python -m fleetpulse serve live --landing /landing/messages --tables /data/fleet \
        --out /tables/live --checkpoint /checkpoints/live

With ``spark-submit``, pass this file and the same arguments. A batch result
is written as Parquet (``--format`` for another file format) and replaced if
it exists. Services run until stopped (``--once`` processes what has landed
and exits):

* ``ping-files``  raw CSV ping files -> typed pings and quarantine;
* ``publish``     raw CSV ping files -> JSON messages in the message log;
* ``live``        raw messages -> de-duplicated keyed log, serving table,
  density clusters and snapshot after every batch; the snapshot is also
  written every 5 seconds, changed or not, under ``<out>/feed``;
* ``changelog``   keyed changelog, or the ``keyed-log`` folder of a live service ->
  serving table with tombstones;
* ``fleet``       raw CSV ping files -> messages -> keyed log -> serving table -> position
  feed, as four queries that feed each other; checkpoints are kept under ``--out``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from fleetpulse.plans import history_jobs, ingest_jobs, map_jobs, message_jobs, serving_jobs

JOB_MODULES = [ingest_jobs, message_jobs, serving_jobs, map_jobs, history_jobs]


def batch_jobs() -> dict:
    """Every public function of the job modules that takes ``(spark, base_dir)``."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            signature = inspect.signature(fn)
            returns_frame = signature.return_annotation in ("DataFrame", "pyspark.sql.DataFrame")
            if list(signature.parameters)[:2] == ["spark", "base_dir"] and returns_frame:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments and run the chosen command; returns the exit status."""
    parser = argparse.ArgumentParser(prog="fleetpulse", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the batch jobs")
    run = sub.add_parser("run", help="run one batch job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", required=True, help="where to write the result")
    run.add_argument("--format", default="parquet")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[*]; default from spark-submit")
    serve = sub.add_parser("serve", help="start a streaming service")
    serve.add_argument("service", choices=["ping-files", "publish", "live", "changelog", "fleet"])
    serve.add_argument("--landing", required=True, help="folder where input files land")
    serve.add_argument("--out", required=True, help="folder for the service's tables and logs")
    serve.add_argument("--checkpoint", help="the service's checkpoint folder (default: <out>/checkpoint)")
    serve.add_argument("--tables", help="folder holding bus_state.parquet, the starting serving table")
    serve.add_argument("--files-per-batch", type=int, help="default: 1; for ping files as many as fit into 256 MB")
    serve.add_argument("--once", action="store_true", help="process what has landed, then stop")
    serve.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    if args.command == "serve":
        return _serve(args, parser)

    jobs = batch_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")

    from fleetpulse.session import build_session

    spark = build_session(args.master, app_name=f"fleetpulse-{args.job}")
    jobs[args.job](spark, args.tables).write.mode("overwrite").format(args.format).save(args.out)
    return 0


def _serve(args, parser) -> int:
    from fleetpulse.operators import clusters, serving
    from fleetpulse.session import build_session
    from fleetpulse.sources import tables
    from fleetpulse.streaming import services, sources
    from fleetpulse.streaming.fleet import FleetService

    args.checkpoint = args.checkpoint or f"{args.out}/checkpoint"
    spark = build_session(args.master, app_name=f"fleetpulse-{args.service}")
    trigger = services.AVAILABLE_NOW if args.once else services.EVERY_FIVE_SECONDS
    if args.service in ("live", "changelog", "fleet") and not args.tables:
        parser.error("--tables is needed for the starting serving table")
    helpers = []
    if args.service == "fleet":
        fleet = FleetService(spark, args.landing, tables.bus_state(spark, args.tables), args.out, csv=True)
        if not args.once:
            fleet.run()
        fleet.start()
        fleet.drain()
        fleet.stop()
        return 0
    if args.service == "ping-files":
        stream = sources.ping_file_stream(spark, args.landing, args.files_per_batch)
        query = services.start(stream, services.csv_ingest_batches(args.out), args.checkpoint, trigger)
    elif args.service == "publish":
        stream = sources.ping_file_stream(spark, args.landing, args.files_per_batch)
        query = services.start(stream, services.csv_publish_batches(args.out), args.checkpoint, trigger)
    elif args.service == "live":
        outputs = {
            "clusters": lambda table: clusters.density_clusters(serving.position_feed(table)),
            "snapshot": lambda table: serving.position_snapshot(serving.position_feed(table)),
        }
        handler = services.message_serving_batches(args.out, tables.bus_state(spark, args.tables), outputs)
        stream = sources.message_stream(spark, args.landing, args.files_per_batch or 1)
        query = services.message_service(stream, handler, args.checkpoint, trigger)
        if not args.once:
            snapshot = {"snapshot": outputs["snapshot"]}
            helpers.append(services.refresh_ticker(spark, f"{args.out}/serving", snapshot, f"{args.out}/feed", f"{args.checkpoint}-feed"))
    else:
        handler = services.changelog_serving_batches(args.out, tables.bus_state(spark, args.tables))
        own_log = args.landing.rstrip("/").endswith("/keyed-log")
        stream = (sources.keyed_log_stream if own_log else sources.changelog_stream)(spark, args.landing, args.files_per_batch or 1)
        query = services.start(stream, handler, args.checkpoint, trigger)
    services.run_to_end(query, *helpers)
    return 0


if __name__ == "__main__":
    sys.exit(main())
