"""Plain DuckDB statements of the queries whose whole result SQL can state. The tests compare the two."""

from importlib.resources import files

_SQL = files("crankwatch.llm") / "sql"

BENCHMARK_CONTAMINATION = (_SQL / "benchmark_contamination.sql").read_text(
    encoding="utf-8"
)
JACCARD_COMPONENTS = (_SQL / "jaccard_components.sql").read_text(encoding="utf-8")
WARC_ROUND_TRIP = (_SQL / "warc_round_trip.sql").read_text(encoding="utf-8")
PHRASE_COLLOCATIONS = (_SQL / "phrase_collocations.sql").read_text(encoding="utf-8")
REPEATED_PASSAGES = (_SQL / "repeated_passages.sql").read_text(encoding="utf-8")
