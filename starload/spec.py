"""Table descriptions of the retail star: source columns, keys and warehouse schemas."""

from __future__ import annotations

import datetime as dt

# Schemas of the source tables, in file order.  Reading with a declared
# schema skips Parquet schema inference (a job per read) and fails fast when an
# extract changes shape.
SOURCE_DDL: dict[str, str] = {
    "payment_feed": "payment_id bigint, customer_id bigint, staff_id bigint, rental_id bigint, "
                    "amount string, payment_date timestamp_ntz, batch_date date",
    "rental_feed": "rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, "
                   "customer_id bigint, return_date timestamp_ntz, staff_id bigint, "
                   "last_update timestamp_ntz, batch_date date",
    "renter": "customer_id bigint, store_id bigint, first_name string, last_name string, "
              "email string, address_id bigint, activebool string, create_date date, "
              "last_update timestamp_ntz, active int, snapshot_date date",
    "film": "film_id bigint, title string, description string, release_year int, "
            "language_id bigint, original_language_id bigint, rental_duration int, "
            "rental_rate float, length int, replacement_cost float, rating string, "
            "special_features array<string>, last_update timestamp_ntz, snapshot_date date",
    "film_category": "film_id bigint, category_id bigint, last_update timestamp_ntz",
    "category": "category_id bigint, name string, last_update timestamp_ntz",
    "film_language": "language_id bigint, name string, last_update timestamp_ntz",
    "inventory": "inventory_id bigint, film_id bigint, store_id bigint, "
                 "last_update timestamp_ntz",
    "staff": "staff_id bigint, first_name string, last_name string, address_id bigint, "
             "email string, store_id bigint, active boolean, username string, "
             "last_update timestamp_ntz",
    "store": "store_id bigint, manager_staff_id bigint, address_id bigint, "
             "last_update timestamp_ntz",
    "store_snapshot": "store_id bigint, manager_staff_id bigint, address_id bigint, "
                      "last_update timestamp_ntz, snapshot_date date",
    "address": "address_id bigint, address string, address2 string, district string, "
               "city_id bigint, postal_code string, phone string, last_update timestamp_ntz",
    "city": "city_id bigint, city string, country_id bigint, country string, "
            "last_update timestamp_ntz",
}

# Column names of each source table, in file order.
SOURCE_COLUMNS: dict[str, list[str]] = {
    name: [part.strip().split(" ")[0] for part in ddl.split(", ")]
    for name, ddl in SOURCE_DDL.items()}

# Declared keys of the source tables, checked before anything is loaded.
SOURCE_KEYS: dict[str, list[str]] = {
    "payment_feed": ["payment_id", "batch_date"],
    "rental_feed": ["rental_id", "last_update", "batch_date"],
    "renter": ["customer_id", "snapshot_date"],
    "film": ["film_id", "snapshot_date"],
    "film_category": ["film_id", "category_id"],
    "inventory": ["inventory_id"],
    "staff": ["staff_id"],
    "store": ["store_id"],
    "address": ["address_id"],
}

# Payment rows must carry these before they can become facts.
PAYMENT_REQUIRED = ["payment_id", "customer_id", "staff_id", "rental_id", "amount", "payment_date"]
# Rental rows must carry these; return_date is optional (open rentals).
RENTAL_REQUIRED = ["rental_id", "rental_date", "inventory_id", "customer_id", "staff_id",
                   "last_update"]

# Attribute columns of each versioned dimension (everything but key and insert_date).
CUSTOMER_ATTRS = ["first_name", "last_name", "active", "address", "district", "city", "country"]
FILM_ATTRS = ["title", "description", "release_year", "rental_duration", "rental_rate", "length",
              "replacement_cost", "rating", "language", "category"]
STORE_ATTRS = ["address", "district", "postal_code", "city", "country"]

FACT_COLUMNS = ["payment_id", "customer_id", "film_id", "store_id", "payment_date",
                "sale_amount", "rental_date", "return_date", "insert_date"]
DIM_DATE_COLUMNS = ["date", "datekey", "year", "month", "day", "quarter", "dayofweek"]

# Warehouse tables written per batch, in load order: dimensions before the fact.
WAREHOUSE_TABLES = ["dim_date", "dim_film", "dim_store", "dim_customer", "fact_sale"]

WAREHOUSE_DDL: dict[str, str] = {
    "dim_date": "date date, datekey bigint, year int, month int, day int, quarter int, "
                "dayofweek int, insert_date date",
    "dim_film": "film_id bigint, title string, description string, release_year int, "
                "rental_duration int, rental_rate decimal(10,2), length int, "
                "replacement_cost decimal(10,2), rating string, language string, "
                "category string, row_hash string, insert_date date",
    "dim_store": "store_id bigint, address string, district string, postal_code string, "
                 "city string, country string, insert_date date",
    "dim_customer": "customer_id bigint, first_name string, last_name string, active smallint, "
                    "address string, district string, city string, country string, "
                    "insert_date date",
    "fact_sale": "payment_id bigint, customer_id bigint, film_id bigint, store_id bigint, "
                 "payment_date timestamp_ntz, sale_amount decimal(10,2), "
                 "rental_date timestamp_ntz, return_date timestamp_ntz, insert_date date",
}

# Text width limits of the warehouse columns, in characters after trimming.
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "renter": {"first_name": 50, "last_name": 50},
    "address": {"address": 255, "district": 50},
    "city": {"city": 50, "country": 50},
    "film": {"title": 255, "description": 255},
}

# Sample days used as job defaults when no batch date is given on the command line.
SAMPLE_BATCH = dt.date(2026, 3, 20)
SAMPLE_SNAPSHOT_BATCH = dt.date(2026, 3, 15)
FIRST_FEED_DAY = dt.date(2026, 3, 1)
