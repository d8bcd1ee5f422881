"""An in-memory paged API for the tests: made-up records, no network."""

from __future__ import annotations


def make_fetcher(total: int, key: str = "users", fail_at: int | None = None):
    """A page fetcher over ``total`` made-up records; ``fail_at`` makes that offset's page fail."""
    records = [{"id": i + 1, "firstName": f"Made-up {i + 1}"} for i in range(total)]

    def fetch(url: str, limit: int, skip: int) -> dict:
        if fail_at is not None and skip <= fail_at < skip + limit:
            raise OSError("page unavailable in this test")
        return {key: records[skip: skip + limit], "total": total, "skip": skip, "limit": limit}

    return fetch
