"""Constants and default thresholds shared by the stages."""

from __future__ import annotations

import datetime as dt

# The twelve administrative okrugs of Moscow, in the warehouse's enum order.
OKRUGS = ("НАО", "ТАО", "ЦАО", "САО", "ЮАО", "ЗАО", "ВАО", "ЮЗАО", "ЮВАО", "СЗАО", "СВАО", "ЗелАО")

# Okrugs that make up New Moscow; there the district is the okrug itself.
NEW_MOSCOW_OKRUGS = ("НАО", "ТАО")

# Station-access modes stored in metro_type.
METRO_TYPES = ("walk", "transport")

# End of an open (active) history version.
OPEN_END = dt.datetime(9999, 12, 31, 23, 59, 59)
OPEN_END_SQL = "TIMESTAMP_NTZ'9999-12-31 23:59:59'"

# Marker phrase of a block page served instead of search results.
BLOCK_MARKER = "Кажется, у вас включён VPN"

# Cleaning: minimum plausible price per square metre (strictly above).
MIN_PRICE_PER_METER = 50000

# Price-drop mart: minimum drop in roubles (strictly above).
MIN_PRICE_DROP = 100000

# Station mart: a station is kept with strictly more flats than this.
MIN_STATION_FLATS = 20

# Column length limits of the warehouse tables.
LENGTH_LIMITS = {"flat_hash": 32, "title": 100, "district": 100, "metro_name": 100, "city": 50}

# Raw gate thresholds.
RAW_MIN_ROWS = 1
RAW_MIN_UNIQUE_ID_RATE = 0.90
RAW_MIN_PRICE_RATE = 0.95
RAW_MIN_ADDRESS_RATE = 0.95

# Silver gate thresholds.
SILVER_MIN_ROWS = 1
SILVER_MAX_REMOVED_PERCENT = 25
SILVER_MAX_OKRUGS = 12
SILVER_MIN_AREA = 5
SILVER_MIN_PRICE = 1_000_000
SILVER_MAX_DISTRICTS = 127
SILVER_MAX_AREA = 1500

# Model gate thresholds.
MODEL_MAX_MAE = 150_000
MODEL_MAX_MAPE = 20

# Boosted-tree settings (upper bound on trees, depth, learning rate, patience, seed).
GBT_MAX_TREES = 4000
GBT_MAX_DEPTH = 8
GBT_STEP_SIZE = 0.05
GBT_PATIENCE = 100
SEED = 42
TEST_FRACTION = 0.2
VALIDATION_FRACTION = 0.15
