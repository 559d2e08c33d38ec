"""Distribution parameters and vocabularies for synthetic data."""

from datetime import date

# Date range of synthetic orders. Signups end earlier so that every customer has time to place an order.
FIRST_DAY = date(2024, 1, 1)
LAST_DAY = date(2025, 12, 31)
LAST_SIGNUP_DAY = date(2025, 12, 1)

# Seasonal demand factors, January to December, and linear demand growth over the whole date range.
MONTH_FACTORS = (1.0, 0.75, 0.85, 0.9, 0.95, 0.9, 0.95, 1.0, 1.1, 1.4, 1.5, 1.2)
TREND_GROWTH = 0.5

# Fraction of customers in each buyer class, and the class's minimum and maximum orders per customer.
BUYER_CLASS_WEIGHTS = {"one_time": 0.55, "light": 0.25, "regular": 0.15, "power": 0.05}
BUYER_CLASS_ORDER_RANGES = {
    "one_time": (1, 1),
    "light": (2, 3),
    "regular": (4, 7),
    "power": (8, 15),
}

# Fraction of orders in each status.
STATUS_WEIGHTS = {"completed": 0.88, "cancelled": 0.06, "returned": 0.06}

# Uniform ranges: items per order, quantity per item, list price, and price paid as a fraction of list price.
LINES_PER_ORDER_RANGE = (1, 4)
QUANTITY_RANGE = (1, 3)
LIST_PRICE_RANGE = (3.0, 250.0)
PRICE_FACTOR_RANGE = (0.85, 1.0)

# Fictional customer names, locations and product categories.
FIRST_NAMES = (
    "Alvra Benno Calix Dorin Elsabe Fenna Garro Halvi Ilsun Joren "
    "Kesta Lumo Marnix Nelda Orrin Pavla Quill Rasko Sunna Tovi"
).split()
LAST_NAMES = (
    "Ashgrel Brantow Corvane Dellmar Eskerly Farnow Grovik Hallorn "
    "Ivesk Jarmold Kelvorn Larkwin Morvell Norsted Oakhurn"
).split()
CITIES = "Ambermouth Birchwick Coldwen Dunhollow Elmreach Foxmere Glenvar Harrowby Ironlea Junipool".split()
STATES = "Arvenia Belmark Corwald Drelland Eastvale".split()
CATEGORIES = "Garden Kitchen Outdoors Paper Tools Toys".split()
