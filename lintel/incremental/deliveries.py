"""Model the initial crawl and later updates as one numbered sequence of deliveries."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

FIRST_CRAWL = 0


class Delivery(NamedTuple):
    """A numbered batch of ``rows``. ``edition`` is a checksum that changes as more rows arrive."""

    number: int
    rows: DataFrame
    edition: int = 0


def list_deliveries(listings: DataFrame, updates: DataFrame) -> list[Delivery]:
    """Return all deliveries in ascending order. Initial crawl rows have a null ``update_id``.

    Any delivery may receive late rows, so its edition is a checksum of its ids that lets a table
    detect a partial merge. Deliveries are weekly, so the list is small. Each delivery's filter is
    pushed down to the scan, which skips the files and row groups of other deliveries.
    """
    initial_ids = listings.select(lit(FIRST_CRAWL), "property_id")
    ids = updates.select("delivery_no", "update_id").union(initial_ids)
    checksum = xxhash64(F.sum(xxhash64("update_id").cast("decimal(38, 0)")))
    editions = dict(ids.groupBy("delivery_no").agg(checksum).collect())

    initial_rows = listings.withColumn("update_id", lit(None).cast("long"))
    initial_delivery = Delivery(FIRST_CRAWL, initial_rows, editions.pop(FIRST_CRAWL, 0))
    update_deliveries = [
        Delivery(
            delivery_no, updates.filter(col("delivery_no") == delivery_no), edition
        )
        for delivery_no, edition in sorted(editions.items())
    ]
    return [initial_delivery, *update_deliveries]
