"""Column names of the sample tables and the laboratory export format."""

# The 11 physicochemical measurements, in the order every feature vector uses.
MEASUREMENTS = [
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "ph",
    "sulphates",
    "alcohol",
]

# The sensory score: the regression target and the source of the 0/1 labels.
QUALITY = "quality"

# Measurements followed by the score: the columns every profile reports on.
PROFILED = MEASUREMENTS + [QUALITY]

# All 18 columns of a sample table, in table order.
SAMPLE_COLUMNS = [
    "sample_id",
    "producer_id",
    "lab_code",
    "vintage",
    "measured_at",
    "received_at",
] + PROFILED

# Header names of the 12 fields of a laboratory export line, in file order
# (the measurements, then quality, spelled as the laboratories deliver them).
EXPORT_HEADER = [
    "fixed acidity",
    "volatile acidity",
    "citric acid",
    "residual sugar",
    "chlorides",
    "free sulfur dioxide",
    "total sulfur dioxide",
    "density",
    "pH",
    "sulphates",
    "alcohol",
    "quality",
]

# Cohort tag values and the tables they come from.
RED = "red"
WHITE = "white"
POOLED = "pooled"
COHORT_TABLES = {RED: "wine_red", WHITE: "wine_white"}
