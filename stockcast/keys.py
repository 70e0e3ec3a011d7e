"""Join and grouping keys. Item codes are not unique across shops, so every key has `shop_id`."""

SHOP_KEYS = ["shop_id"]
ITEM_KEYS = ["shop_id", "item_id"]
ITEM_NAME_KEYS = ["shop_id", "item_name"]
ITEM_ID_NAME_KEYS = ["shop_id", "item_id", "item_name"]
ITEM_DAY_KEYS = ["shop_id", "item_id", "sale_date"]
DAILY_DEMAND_KEYS = ["shop_id", "sale_date", "item_id", "item_name"]
WEATHER_DAY_KEYS = ["shop_id", "weather_date"]
SALES_FILE_KEYS = ["shop_id", "source_file"]
RUN_KEYS = ["shop_id", "run_date"]
RUN_ITEM_KEYS = ["shop_id", "run_date", "item_id"]

# Forecast variants produced for every item: without and with weather features.
VARIANTS = ("baseline", "weather")
