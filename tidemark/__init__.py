"""tidemark: data-quality ETL and film-rental analytics as Spark jobs.

The package turns raw customer-order feeds into clean, deduplicated tables with a
quarantine and a quality log, and computes rental, stock, balance and rewards
reports over a film-rental schema.  Every job is a DataFrame plan: Catalyst does
the pruning and pushdown, shuffles happen only on the keys a job groups or joins
by, and the few places that need per-partition logic use Arrow-batched pandas.

Layout:
    sources    -- readers and writers (CSV staging, dump text, Parquet tables,
                  create-only attempt folders), a dirty-data generator for tests
    functions  -- Column expressions (cleaning rules, text helpers)
    operators  -- reusable DataFrame operators (ordered numbering, latest row per
                  key, point-in-time rebuilds, integrity checks and maintenance,
                  search vectors, connected components, near duplicates)
    plans      -- the jobs: customer ETL, profiling, rental reports, integrity and
                  maintenance, dump loading, snapshots, the SQL API
    streaming  -- incremental versions of the feed jobs on Structured Streaming
    sql        -- DuckDB reference SQL used by the tests

Run a job from the command line with ``python -m tidemark <job> <source_dir>``.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
