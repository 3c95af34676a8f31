"""Sales call feed definition. Records have no call ID, client ID or full date."""

from starwright.functions.parsing import DecimalFormat, IntegerFormat
from starwright.sources.feeds import Feed, Field

_COUNT_FORMAT = IntegerFormat(0, 2**16 - 1)

CONTACTS = Feed(
    name="contacts",
    staging_table="stg_contacts",
    lines_table="contact_csv_lines",
    delimiter=";",
    # Source file columns and their declared widths.
    fields=(
        Field("age", 10, IntegerFormat(0, 255)),
        Field("job", 50),
        Field("marital", 30),
        Field("education", 50),
        Field("default_credito", 20),
        Field("housing", 20),
        Field("loan", 20),
        Field("contact", 30),
        Field("month", 10),
        Field("day_of_week", 10),
        Field("duration", 20, IntegerFormat(0, 2**32 - 1)),
        Field("campaign", 20, _COUNT_FORMAT),
        Field("pdays", 20, _COUNT_FORMAT),
        Field("previous", 20, _COUNT_FORMAT),
        Field("poutcome", 30),
        Field("emp_var_rate", 20, DecimalFormat(4, 1)),
        Field("cons_price_idx", 20, DecimalFormat(6, 3)),
        Field("cons_conf_idx", 20, DecimalFormat(5, 1)),
        Field("euribor3m", 20, DecimalFormat(6, 3)),
        Field("nr_employed", 20, DecimalFormat(8, 1)),
        Field("y", 10),
    ),
)
