"""Synthetic CSV extracts for a marketplace with two orders, used as input to the build."""

from starmart.schemas import RAW_SCHEMAS

STAR_ROW_COUNTS = {
    "dim_customer": 2,
    "dim_product": 1,
    "dim_seller": 1,
    "dim_date": 2,
    "fact_orders": 3,
}

_RECORDS = {
    "raw_orders": [
        "o1,c1,delivered,2023-01-31 10:00:00,2023-02-03,2023-02-10",
        "o2,c2,delivered,2023-02-01,,",
    ],
    "raw_order_items": [
        "o1,1,p1,s1,,10.00,1.50",
        "o1,2,p1,s1,,10.00,1.50",
        "o2,1,p1,s1,,40,0",
        "o2,2,p1,s1,,free,0",
    ],
    "raw_payments": ["o1,1,card,2,23.00"],
    "raw_reviews": ['o1,5,"fast,\n""very"" good",2023-02-04'],
    "raw_customers": ['c1,b1,01310,"two\nlines",AA', "c2,b2,20000,town,BB"],
    "raw_sellers": ["s1,01000,town,AA"],
    "raw_products": ["p1,local,100,10,10,10,"],
    "raw_category_translation": ["local,toys"],
}


def extract_files() -> dict[str, str]:
    """Return the CSV content of each extract, keyed by its path relative to the input root."""
    return {
        f"{name}/all.csv": "\n".join([",".join(RAW_SCHEMAS[name].names), *records, ""])
        for name, records in _RECORDS.items()
    }
