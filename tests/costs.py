"""Helpers for measuring the cost of a job."""

from pyspark.sql import functions as F

from sitevec.operators import tiles


def record_tile_bytes(monkeypatch):
    """Return a list that records the query vector bytes sent to shards by each tiled comparison."""
    bytes_sent = []
    original_compare = tiles.compare_in_tiles

    def compare_spy(queries, candidates, kernel, schema, width=1, *args):
        shards = F.array_distinct(
            F.transform("cells", lambda cell: F.floor(cell / width))
        )
        bytes_sent.append(
            queries.agg(F.sum(F.size(shards) * F.length("vector"))).first()[0] or 0
        )
        return original_compare(queries, candidates, kernel, schema, width, *args)

    monkeypatch.setattr(tiles, "compare_in_tiles", compare_spy)
    return bytes_sent
