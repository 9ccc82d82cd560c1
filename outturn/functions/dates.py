"""Calendar attributes for the date dimensions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# SQL template for each attribute of the date `{0}`. Names are English in every locale.
ATTRIBUTES = {
    "date": "{0}",
    "day_key": "year({0}) * 10000 + month({0}) * 100 + day({0})",
    "month_key": "year({0}) * 100 + month({0})",
    "year": "year({0})",
    "quarter": "quarter({0})",
    "year_quarter": "concat(year({0}), '-Q', quarter({0}))",
    "month": "month({0})",
    "month_name": "date_format({0}, 'MMMM')",
    "short_month_name": "date_format({0}, 'MMM')",
    "iso_week": "weekofyear({0})",
    "day": "day({0})",
    "day_name": "date_format({0}, 'EEEE')",
    "days_since_monday": "weekday({0})",
    "is_weekend": "weekday({0}) >= 5",
}


def date_attribute(day: str, attribute: str) -> Column:
    """Return one of `ATTRIBUTES` for the date `day`, or null if the date is null."""
    return expr(ATTRIBUTES[attribute].format(day))


def date_columns(day: str, /, **attributes: str) -> list[Column]:
    """Return an aliased date attribute column for each `column_name="attribute"` argument."""
    return [
        date_attribute(day, attribute).alias(name)
        for name, attribute in attributes.items()
    ]
