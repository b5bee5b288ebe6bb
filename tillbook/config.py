"""Business rule configuration that varies by retail chain."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    """Business codes and statuses used by the jobs. The defaults are for Colombia."""

    # Product code that the tills use for the plastic-bag levy.
    bag_code: str = "108046853797"
    # Non-payment tender codes: discounts booked as expenses, and change adjustments.
    expense_tenders: tuple[str, ...] = ("81", "82", "84")
    change_tenders: tuple[str, ...] = ("83",)
    # The tax authority's fallback code for payment methods that the chain does not list.
    catch_all_payment_code: str = "ZZZ"
    currency: str = "COP"
    utc_offset: str = "-05:00"
    # Placeholder IDs for an unidentified customer, in POS data and on invoices respectively.
    anonymous_customer: str = "999999999999"
    final_consumer: str = "222222222222"
    # Stores with this prefix issue test invoices.
    test_store_prefix: str = "SE"
    # Statuses of a stored XML invoice.
    announced_statuses: tuple[int, ...] = (1, 7)
    ready_status: int = 1
    accepted_status: int = 3
    rejected_status: int = 4
    retry_status: int = 7
    notification_channel: str = "new_document"

    @property
    def allowance_tenders(self) -> tuple[str, ...]:
        """Tender codes that reduce the amount payable rather than count as payments."""
        return self.expense_tenders + self.change_tenders


DEFAULT_RULES = Rules()
