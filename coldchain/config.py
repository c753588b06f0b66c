"""Business constants shared by every job.

Thresholds are keyword defaults of the operators that use them; they live here
so that a job and its tests agree on one value.
"""

# Sales and store categories treated as perishable; matched exactly
# (case and white space matter, null never matches).
PERISHABLE_CATEGORIES = ("Fruits & Vegetables", "Dairy", "Seafood", "Groceries")

# Spoilage-risk rule on weather: High above both HIGH bounds, Medium above both
# MEDIUM bounds, Low otherwise. Bounds are strict; missing weather is Low.
HIGH_RISK_TEMP = 25.0
HIGH_RISK_HUMIDITY = 80.0
MEDIUM_RISK_TEMP = 20.0
MEDIUM_RISK_HUMIDITY = 70.0

# Risk rule used when the weather columns are absent: stock below this is High.
STOCK_ONLY_HIGH_BELOW = 5

# Alerts: stock below this with High risk.
LOW_STOCK_BELOW = 50

RISK_LEVELS = ("Low", "Medium", "High")

# Equal-width card-tenure bins used for the promotion summary.
TENURE_BINS = 10

# Exponential smoothing weight of the newest day in the demand forecast.
SMOOTHING_ALPHA = 0.3

# Weather source files, in the order their rows are read.
WEATHER_FILES = ("weather_train.csv", "weather_test.csv")

# Raw feed table names.
SALES = "grocery_sales"
INVENTORY = "store_inventory"
WEATHER = "weather_readings"
PROMOTIONS = "card_promotions"
DROPS = "inventory_drops"
BUNDLES = "result_bundles"

# Columns of the raw feeds that every run starts from.
FEED_COLUMNS = {
    SALES: "product_id string, product_name string, catagory string, supplier_id string, stock_quantity bigint, "
           "reorder_level bigint, unit_price string, date_received string, expiration_date string, "
           "warehouse_location string, status string",
    INVENTORY: "date string, store_id string, product_id string, category string, region string, inventory_level bigint, "
               "units_sold bigint, units_ordered bigint, demand_forecast double, price double, discount bigint, "
               "weather_condition string, holiday_promotion bigint, competitor_pricing double, seasonality string, "
               "file_name string",
    WEATHER: "date string, meantemp double, humidity double, wind_speed double, meanpressure double, source_file string",
    PROMOTIONS: "customer_id bigint, resp bigint, card_tenure double, risk_score double, num_promoted bigint, "
                "avg_bal double, geo_group string, res_type string",
}

# Header of a daily inventory chunk file, in file order, and the column name
# each header field maps to.
CHUNK_HEADER = (
    "Date", "Store ID", "Product ID", "Category", "Region", "Inventory Level",
    "Units Sold", "Units Ordered", "Demand Forecast", "Price", "Discount",
    "Weather Condition", "Holiday/Promotion", "Competitor Pricing", "Seasonality",
)
CHUNK_COLUMNS = (
    "date", "store_id", "product_id", "category", "region", "inventory_level",
    "units_sold", "units_ordered", "demand_forecast", "price", "discount",
    "weather_condition", "holiday_promotion", "competitor_pricing", "seasonality",
)
CHUNK_INTEGER_COLUMNS = ("inventory_level", "units_sold", "units_ordered", "discount", "holiday_promotion")
CHUNK_DECIMAL_COLUMNS = ("demand_forecast", "price", "competitor_pricing")

# Raw column names that older exports use, and the name the jobs use.
COLUMN_ALIASES = {
    "catagory": "category",
    "Catagory": "category",
    "Category": "category",
    "Product ID": "product_id",
    "Product_ID": "product_id",
    "Product Name": "product_name",
    "Product_Name": "product_name",
    "Stock Quantity": "stock_quantity",
    "Stock_Quantity": "stock_quantity",
    "Units Sold": "units_sold",
    "Units_Sold": "units_sold",
    "Unit_Price": "unit_price",
    "Date_Received": "date_received",
    "Date": "date",
}
