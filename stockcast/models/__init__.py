"""Demand models and their out-of-sample evaluation.

All models train on a *series*: one row per item and day with sales, containing `daily_demand` and
that day's nullable `temp_avg` and `precipitation`. The calendar bounds the row count per item,
so grouping by item is safe regardless of how many items or point-of-sale rows a shop has.
"""
