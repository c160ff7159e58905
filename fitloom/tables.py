"""Column groups and schemas of the input tables.

Table NAME is the Parquet file or directory ``NAME.parquet`` in a job's ``data_dir``. Timestamps are timezone-naive UTC.

``country_years``    happiness and GDP per territory and year; may contain duplicate rows
``abalones``         shellfish measurements and age in rings, keyed by ``specimen_id``
``tumour_cases``     30 features and a diagnosis per tissue sample, keyed by ``case_id``
``flare_samples``    archived solar regions, labelled by whether a major flare came a day later, keyed by ``sample_id``
``flare_order``      sample processing order, keyed by ``seq``; may skip or repeat a sample
``region_readings``  feed of magnetic measurements; rows with the same ``reading_id`` are exact duplicates
``flare_events``     feed of flares; rows with the same ``flare_id`` are exact duplicates
``garment_images``   greyscale clothing images, keyed by ``image_id``; ``garment_labels`` holds their classes
``risk_screenings``  people scored by a third-party risk tool, keyed by ``screening_id``
``csv_files``        raw CSV files, one per row, keyed by ``file_id``
``array_files``      raw NPY and IDX files, one per row, keyed by ``folder_id`` and ``file_name``
"""

from itertools import combinations

SPECIMEN_MEASURES = [
    "shell_length",
    "diameter",
    "height",
    "whole_weight",
    "shucked_weight",
    "viscera_weight",
    "shell_weight",
]
# Diameter is nearly collinear with shell length, so the age models exclude it.
AGE_PREDICTORS = [name for name in SPECIMEN_MEASURES if name != "diameter"]

CELL_CHARACTERISTICS = [
    "radius",
    "texture",
    "perimeter",
    "area",
    "smoothness",
    "compactness",
    "concavity",
    "concave_points",
    "symmetry",
    "fractal_dimension",
]
TUMOUR_FEATURES = [
    f"{name}_{stat}"
    for stat in ("mean", "se", "worst")
    for name in CELL_CHARACTERISTICS
]

READING_MEASURES = [
    "usflux",
    "meangam",
    "meangbt",
    "meangbz",
    "meangbh",
    "meanjzd",
    "totusjz",
    "meanalp",
    "meanjzh",
    "totusjh",
    "absnjzh",
    "savncpp",
    "meanpot",
    "totpot",
    "meanshr",
    "shrgt45",
    "r_value",
    "area_acr",
]

# Lengths of a flare sample's array columns, and each feature block's index range in the concatenated vector.
# The blocks hold the measures, their changes over time, historical activity and the measures' ranges.
SAMPLE_ARRAYS = {"main_timechange": 90, "historical": 1, "maxmin": 18}
FEATURE_BLOCKS = {
    "FS-I": range(0, 18),
    "FS-II": range(18, 90),
    "FS-III": range(90, 91),
    "FS-IV": range(91, 109),
}
# The 15 non-empty subsets of blocks, sorted by size and then by block order. Reports number them from 1.
BLOCK_SUBSETS = [
    subset for size in range(1, 5) for subset in combinations(FEATURE_BLOCKS, size)
]

IMAGE_SIDE_LENGTH = 28
# The names of garment classes 0 to 9.
GARMENT_NAMES = [
    "T-Shirt",
    "Trouser",
    "Pullover",
    "Dress",
    "Coat",
    "Sandal",
    "Shirt",
    "Sneaker",
    "Bag",
    "Ankle Boot",
]

SCREENING_CATEGORICAL_COLUMNS = [
    "sex",
    "age_cat",
    "race",
    "c_charge_degree",
    "c_charge_desc",
    "r_charge_degree",
]

# Strings that represent a missing value in the raw CSV files.
MISSING_TOKENS = ["", "NA", "N/A", "NaN", "null"]
# Maps column names to raw CSV headers where the two differ. Blank headers are identified by position.
SOURCE_HEADERS = {
    "entity": "Entity",
    "code": "Code",
    "survey_year": "Year",
    "ladder_score": "Ladder score",
    "gdp_per_capita": "GDP per capita, PPP ($)",
    "population": "Population (estimates)",
    "continent": "Continent",
    "specimen_id": "Unnamed: 0",
    "shell_length": "Length",
    "diameter": "Diameter",
    "height": "Height",
    "whole_weight": "Whole_weight",
    "shucked_weight": "Shucked_weight",
    "viscera_weight": "Viscera_weight",
    "shell_weight": "Shell_weight",
    "rings": "Rings",
    "case_id": "id",
    "unnamed_32": "Unnamed: 32",
    "screening_id": "id",
    "full_name": "name",
    "first_name": "first",
    "last_name": "last",
    "decile_score_1": "decile_score.1",
}

COUNTRY_YEARS_SCHEMA = """
    entity string, code string, survey_year int, ladder_score double, gdp_per_capita double,
    population bigint, continent string
"""
ABALONES_SCHEMA = (
    f"specimen_id bigint, {' double, '.join(SPECIMEN_MEASURES)} double, rings int"
)
TUMOUR_CASES_SCHEMA = f"case_id bigint, diagnosis string, {' double, '.join(TUMOUR_FEATURES)} double, unnamed_32 double"
REGION_READINGS_SCHEMA = f"""
    reading_id bigint, region_id bigint, observed_at timestamp_ntz, received_at timestamp_ntz,
    {" double, ".join(READING_MEASURES)} double
"""
FLARE_EVENTS_SCHEMA = """
    flare_id bigint, region_id bigint, peak_time timestamp_ntz, magnitude string, activity_score double,
    received_at timestamp_ntz
"""
RISK_SCREENINGS_SCHEMA = """
    screening_id bigint, full_name string, first_name string, last_name string, screening_date string,
    sex string, dob string, age int, age_cat string, race string, juv_fel_count int, decile_score int,
    priors_count int, days_b_screening_arrest int, c_jail_in string, c_case_number string, c_offense_date string,
    c_charge_degree string, c_charge_desc string, is_recid int, num_r_cases int, r_charge_degree string,
    r_offense_date string, r_charge_desc string, v_type_of_assessment string, v_decile_score int,
    v_score_text string, type_of_assessment string, decile_score_1 int, score_text string
"""
CSV_FILES_SCHEMA = "file_id bigint, file_name string, content string"
