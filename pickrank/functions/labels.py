"""Display labels and formatting for the published tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Published labels, in Brazilian Portuguese: the three ticker statuses, the label for a ticker picked by
# every broker, and the fallback name used when a page omits the broker.
ADDED = "Entrada"
KEPT = "Manutenção"
REMOVED = "Saída"
UNANIMOUS = "(UNANIMIDADE)"
UNKNOWN_BROKER = "Desconhecida"


def change_status(in_current: Column, in_previous: Column) -> Column:
    """Return a ticker's change status between the previous and current lists, or null if it is in neither."""
    return (
        F.when(in_current & in_previous, KEPT)
        .when(in_current, ADDED)
        .when(in_previous, REMOVED)
    )


def unanimity_label(is_unanimous: Column) -> Column:
    """Return the label for a unanimous pick, or an empty string otherwise."""
    return F.when(is_unanimous, UNANIMOUS).otherwise("")


def format_currency(amount: Column) -> Column:
    """A whole amount as Brazilian currency, like `R$ 1.234.567,00`; empty unless it is positive."""
    formatted = F.translate(F.format_number(amount, 0), ",", ".")
    return F.when(
        amount > 0, F.concat(F.lit("R$ "), formatted, F.lit(",00"))
    ).otherwise("")
