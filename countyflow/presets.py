"""Fixed values of the county data sources: markers, header texts, labels and the peer map."""

# Marker lines of the state code listing: the state section starts after the first and
# ends at the second (case-sensitive substrings; note four and six spaces).
STATE_SECTION_START = "state-level    place"
COUNTY_SECTION_START = "county-level      place"

# Class token of the population tables on the two HTML pages.
TABLE_CLASS = "wikitable"

# Flattened header texts of the state population table and the columns they become.
STATE_POPULATION_HEADERS = {
    "Region or district Region or district": "region",
    "Resident estimate[6][c] July 1, 2030 (est.)": "pop_2030",
    "Resident estimate[6][c] April 1, 2020": "pop_2020",
    "Share of residents Share of residents": "resident_share",
}

# Header texts of the peer-region population table and the columns they become.
PEER_POPULATION_HEADERS = {
    "Posição": "position",
    "Unidade territorial": "territorial_unit",
    "População (Estimativa 2030)[5]": "pop_2030",
    "Percentual": "percent",
}

# Column names of both population pages and the names that enrichment gives them.
ENRICHMENT_HEADERS = {
    "Region or district Region or district": "state_name",
    "Resident estimate[6][c] July 1, 2030 (est.)": "usa_state_pop",
    "Unidade territorial": "br_state",
    "População (Estimativa 2030)[5]": "br_state_pop",
}

# Source names in the fetch log.
SOURCE_COUNTY_API = "county_api"
SOURCE_FIPS_LISTING = "fips_listing"
SOURCE_STATE_POPULATION = "state_population_page"
SOURCE_PEER_POPULATION = "peer_population_page"

# Map categories and the prevalence bounds between them (fractions, not percent).
CATEGORY_BOUNDS = (0.01, 0.05)
CATEGORY_LABELS = ("<1%", "1-5%", ">5%")

# Suffix written after the one-decimal prevalence in a message's label.
PREVALENCE_LABEL_SUFFIX = " (-)"

# A fixed US-state to peer-state map, for enrichment without a stored peer table.
PEER_MAP = {
    "ARIZONA": "SANTA CATARINA",
    "ARKANSAS": "ALAGOAS",
    "MINNESOTA": "MARANHÃO",
    "NEW JERSEY": "CEARÁ",
    "OKLAHOMA": "AMAZONAS",
    "TENNESSEE": "GOIÁS",
    "UTAH": "ESPÍRITO SANTO",
    "VERMONT": "ACRE",
    "VIRGINIA": "CEARÁ",
    "WISCONSIN": "AMAZONAS",
}

# Fields of a county record as the county API and the stored collection carry them.
COUNTY_FIELDS = (
    "survey_year",
    "state_abbr",
    "county_name",
    "fips_county",
    "asd_cases",
    "population",
    "prevalence",
    "prevalence_ci",
    "map_category",
)

# Fields of a county measure message.
MESSAGE_FIELDS = (
    "fips_county",
    "county_name",
    "cases_asd",
    "pop",
    "prevalence_asd",
    "prevalence_asd_ci",
    "map_category",
)

# Upper bound on rows of a reference table that may be broadcast to every executor.
BROADCAST_MAX_ROWS = 1_000_000
