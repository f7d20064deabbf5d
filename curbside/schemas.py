"""Column layouts of the ticket, cache and gold tables."""

from __future__ import annotations

from pyspark.sql.types import DoubleType, StringType, StructField, StructType

# The 37 ticket fields in message order; all text except the three integers.
TICKET_FIELDS = [
    "summons_number", "issue_date", "violation_code", "violation_description", "fine_amount",
    "registration_state", "vehicle_make", "street_name", "plate_id", "state", "vehicle_body_type",
    "plate_type", "issuing_agency", "street_code1", "street_code2", "street_code3",
    "vehicle_expiration_date", "violation_location", "violation_precinct", "issuer_precinct",
    "issuer_code", "issuer_command", "issuer_squad", "violation_time", "violation_county",
    "violation_in_front_of_or_opposite", "house_number", "date_first_observed", "law_section",
    "sub_division", "days_parking_in_effect", "from_hours_in_effect", "to_hours_in_effect",
    "unregistered_vehicle", "vehicle_year", "meter_number", "feet_from_curb",
]
INTEGER_FIELDS = ["unregistered_vehicle", "vehicle_year", "feet_from_curb"]

# The 8-field short layout of the raw ticket landing.
SHORT_FIELDS = [
    "summons_number", "issue_date", "violation_code", "violation_description",
    "house_number", "street_name", "violation_county", "plate_id",
]

# The address triple a geocoder resolves, as written on the ticket.
ADDRESS_TRIPLE = ["house_number", "street_name", "violation_county"]

# Normalized keys added by the silver ticket table.
SILVER_KEYS = ["st_name_norm", "h_num_norm", "boro_norm", "issuer_type"]

# Match columns added by the gold table.
MATCH_COLUMNS = ["longitude", "latitude", "h_num_addr", "house_dist", "match_type"]

COORDS = StructType([StructField("lat", DoubleType()), StructField("lon", DoubleType())])

CACHE_SCHEMA = StructType(
    [StructField(name, StringType()) for name in ADDRESS_TRIPLE] + [StructField("coords", COORDS)]
)


def gold_columns() -> list[str]:
    return TICKET_FIELDS + SILVER_KEYS + MATCH_COLUMNS
