"""Normalization of the ticket join key, whose format differs across source tables."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.dates import to_business_date
from tillbook.functions.records import Fields, Record
from tillbook.functions.text import strip_leading_zeros, zero_pad

TILL_DAY_KEY = ("fecha", "almacen", "terminal")
TICKET_KEY = (*TILL_DAY_KEY, "trx")
# Partition columns of the feeds: business date and a bucket of that day's tickets.
LOT_KEY = ("fecha", "lot")
# Name of the column that stores ``ticket_hash`` in landed feeds.
TICKET_HASH = "ticket_hash"

STORE_WIDTH = 3
TILL_WIDTH = 3
TRANSACTION_WIDTH = 4


def ticket_key(
    date: Column, store: Column, till: Column, transaction: Column
) -> Fields:
    """Build the four key columns: date and store unchanged, till and transaction zero-padded."""
    padded = zero_pad(till, TILL_WIDTH), zero_pad(transaction, TRANSACTION_WIDTH)
    return dict(zip(TICKET_KEY, (date, store, *padded)))


def ticket_hash(key: Record = F.col) -> Column:
    """Return a 64-bit hash of the four ticket key columns."""
    return F.xxhash64(*map(key, TICKET_KEY))


def document_ticket_key() -> Fields:
    """Build the ticket key for a stored document."""
    date = to_business_date(F.col("fecha_pos"))
    return ticket_key(
        date, F.col("tienda_pos"), F.col("terminal"), F.col("transaccion")
    )


def store_number(store: Column) -> Column:
    """Zero-pad a store number to match the stores table."""
    return zero_pad(store, STORE_WIDTH)


def exceeds_till_width(till: Column) -> Column:
    """Check whether a till number is too long for the key and would collide with another till."""
    return F.length(strip_leading_zeros(till)) > TILL_WIDTH


@dataclass(frozen=True)
class TicketSelection:
    """A ticket key filter. Omit fields to select all tickets for a till, store or day."""

    date: str | None = None
    store: str | None = None
    till: str | None = None
    transaction: str | None = None

    def parts(self) -> Fields:
        """Return the specified key columns with their normalized values."""
        values = (self.date, self.store, self.till, self.transaction)
        key_cols = ticket_key(*(F.lit(part) for part in values))
        return {
            name: key_cols[name]
            for name, part in zip(TICKET_KEY, values)
            if part is not None
        }

    def condition(self) -> Column:
        """Build the key filter. Date and store use plain equality to allow predicate pushdown."""
        condition = F.lit(True)
        for name, value in self.parts().items():
            condition &= F.col(name) == value
        return condition


ALL_TICKETS = TicketSelection()
