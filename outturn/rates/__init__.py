"""Exchange rate parsing and currency conversion.

This package never calls the rate API. It reads stored responses from a table, so reruns use the
same rates.
"""
