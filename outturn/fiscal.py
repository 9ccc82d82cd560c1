"""Default reporting calendar and finance conventions."""

from datetime import date

REPORTING_CURRENCY = "EUR"

# End of the last closed accounting period. Later months have budgets but no actuals yet.
CLOSED_THROUGH = date(2025, 6, 30)

# A ledger row is late when it arrives more than this many days after the end of its month.
LATE_AFTER_DAYS = 30

# Comparison tolerance: amounts are unrounded floats, so differences up to half a cent are ignored.
HALF_CENT = 0.005
