"""Tests for customer registry merging and typo matching. All customer numbers are synthetic."""

from itertools import product

from tests.support.tables import tender, write_tables
from tillbook.jobs.extracts import MERGED_REGISTRY
from tillbook.plans import lookups
from tillbook.sources.output import OutputFolder


def classify_typo(entered: str, intended: str) -> str | None:
    def get_deletion_variants(text: str) -> set[str]:
        return {text[:n] + text[n + 1 :] for n in range(len(text))}

    if intended in get_deletion_variants(entered):
        return "extra"
    if entered in get_deletion_variants(intended):
        return "dropped"
    if len(entered) != len(intended):
        return None
    first_diff, *other_diffs = (
        n for n in range(len(entered)) if entered[n] != intended[n]
    )
    if not other_diffs:
        return "replaced"
    is_swap = (
        other_diffs == [first_diff + 1]
        and entered[first_diff : first_diff + 2]
        == intended[first_diff : first_diff + 2][::-1]
    )
    return "swapped" if is_swap else None


def test_near_matches_agree_with_brute_force(spark, tmp_path):
    numbers = [
        "".join(chars) for size in range(1, 5) for chars in product("1 😀", repeat=size)
    ]
    numbers += [
        "7" * size + suffix
        for size in (62, 63, 2000)
        for suffix in ("12", "21", "1", "123")
    ]
    registered = numbers[::3]
    unregistered = sorted(set(numbers) - set(numbers[::3]))
    folder = write_tables(
        tmp_path,
        tenders=[tender(numero_cliente=f"00{number}") for number in numbers],
        customer_registry=[{"cedula": number} for number in registered],
    )
    actual = (
        lookups.customer_number_near_matches(spark, folder).drop("candidates").collect()
    )
    pairs = [
        (*pair, classify_typo(*pair)) for pair in product(unregistered, registered)
    ]
    assert sorted(actual) == sorted(pair for pair in pairs if pair[2])


def test_registry_merge_retains_earlier_customers_without_duplicates(spark, tmp_path):
    output = str(tmp_path / "output")
    for run, new_numbers in enumerate((["1", "2", "2", None], ["2", "3"], ["3"])):
        folder = write_tables(
            tmp_path / str(run),
            customer_registry=[{"cedula": "1"}, {"cedula": "01"}],
            new_customers=[{"numero_documento": number} for number in new_numbers],
        )
        lookups.merge_customer_registries(spark, folder, output)
    merged = OutputFolder(spark, output).read(MERGED_REGISTRY).collect()
    assert sorted(row.cedula for row in merged) == ["01", "1", "2", "3"]
