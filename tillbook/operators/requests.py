"""Process invoice requests for individual tickets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_RULES, Rules
from tillbook.functions.document import invoice_documents
from tillbook.functions.keys import TICKET_KEY
from tillbook.functions.money import zero_if_null
from tillbook.functions.styles import TEXT_STYLE
from tillbook.operators.invoices import as_json, is_invoiced
from tillbook.operators.joins import join_lookup
from tillbook.operators.tickets import assemble_tickets
from tillbook.sources.scratch import staged
from tillbook.sources.tables import PointOfSale


def process_invoice_requests(
    requests: DataFrame, sales: PointOfSale, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add response columns to each invoice request, joining on the ticket key.

    ``outcome`` is ``bad_request`` if any key column is null, ``unknown`` if no feed contains the
    ticket, and otherwise ``withheld``, ``incomplete`` or ``answered``. ``reasons`` holds the
    ticket's sorted failure reasons. Only answered requests have ``json_texto`` and a positive
    ``invoice_count``. Only requested tickets are built, once each regardless of duplicate requests.
    """
    requested_keys = staged(requests.select(*TICKET_KEY).dropna().distinct())
    matched_outcome = F.when(F.col("withheld"), "withheld").when(
        is_invoiced(), "answered"
    )
    responses = assemble_tickets(sales.of_tickets(requested_keys), rules).select(
        *TICKET_KEY,
        matched_outcome.otherwise("incomplete").alias("outcome"),
        F.sort_array("reasons").alias("reasons"),
        F.size("invoices").cast("bigint").alias("invoice_count"),
        F.when(is_invoiced(), as_json(invoice_documents(TEXT_STYLE, rules))).alias(
            "json_texto"
        ),
    )
    unmatched_outcome = F.when(F.concat(*TICKET_KEY).isNull(), "bad_request").otherwise(
        "unknown"
    )
    return join_lookup(requests, responses, TICKET_KEY).withColumns(
        {
            "outcome": F.coalesce("outcome", unmatched_outcome),
            "reasons": F.coalesce("reasons", F.array()),
            "invoice_count": zero_if_null(F.col("invoice_count")),
        }
    )
