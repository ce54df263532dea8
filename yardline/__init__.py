"""Player-tracking analytics on Spark.

The package turns sensor messages from American-football games into a bronze /
silver / gold set of tables: decoded events, cleaned tracking samples, workload
features, a star schema with a nearest-cornerback separation fact, matchup
rankings and a play-success model.  Every job is a DataFrame transformation;
I/O sits at the edges so the same code serves batch refreshes and streams.

Sub-packages:

- ``functions``: column expressions (payload decoding, strict casts, keys).
- ``operators``: reusable DataFrame operators (keyed dedup, quality rules,
  nearest-neighbour per frame, top-k per group, checked broadcasts).
- ``sources``: readers for broker records, landed JSON lines and sheets.
- ``plans``: the data products (silver, dimensions, fact, analytics, features,
  scoring, audits, table maintenance, full refresh).
- ``streaming``: incremental ingestion and streaming monitors.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
