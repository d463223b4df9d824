"""Declared schemas of the input tables. Areas are in square metres, coordinates in degrees."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID = LongType()
_WHOLE = IntegerType()
_NUMBER = DoubleType()
_TEXT = StringType()
_UTC_TIME = TimestampNTZType()

_POINT_FIELDS = {"latitude": _NUMBER, "longitude": _NUMBER}
_APARTMENT_FIELDS = {
    **_POINT_FIELDS,
    "rooms": _WHOLE,
    "garages": _WHOLE,
    "useful_area": _NUMBER,
    "interior_quality": _WHOLE,
    "value": _NUMBER,
}
_ADVERT_FIELDS = {**_APARTMENT_FIELDS, "time_on_market": _NUMBER, "sold": _WHOLE}


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ADVERT_SCHEMA = _build_schema(**_ADVERT_FIELDS)

SCHEMAS = {
    "listings": _build_schema(unit_id=_ID, **_ADVERT_FIELDS),
    "targets": _build_schema(unit_id=_ID, **_APARTMENT_FIELDS),
    "addresses": _build_schema(
        place_id=_ID,
        **_POINT_FIELDS,
        address=_TEXT,
        geocoded_neighborhood=_TEXT,
        point_location=_TEXT
    ),
    "gps_points": _build_schema(point_id=_ID, **_POINT_FIELDS),
    "geocode_responses": _build_schema(
        response_id=_ID, point_id=_ID, fetched_at=_UTC_TIME, response=_TEXT
    ),
    "appraisals": _build_schema(
        unit_id=_ID, point_estimate=_NUMBER, estimated_days=_NUMBER
    ),
    "purchases": _build_schema(
        unit_id=_ID, round_id=_ID, value=_NUMBER, predicted_days=_NUMBER, profit=_NUMBER
    ),
    "listing_updates": _build_schema(
        update_id=_ID,
        unit_id=_ID,
        updated_at=_UTC_TIME,
        withdrawn=BooleanType(),
        **_ADVERT_FIELDS
    ),
    "listing_lines": _build_schema(
        line_id=_ID, file_name=_TEXT, line_no=_WHOLE, line=_TEXT
    ),
    "address_lines": _build_schema(
        line_id=_ID, file_name=_TEXT, line_no=_WHOLE, line=_TEXT
    ),
    "saved_models": _build_schema(model_name=_TEXT, feature=_TEXT, coefficient=_NUMBER),
    "listing_history": _build_schema(
        unit_id=_ID, advertised_on=DateType(), price_paid=_NUMBER
    ),
    "renovation_rates": _build_schema(
        from_quality=_ID, cost_per_m2=_NUMBER, work_days=_NUMBER
    ),
}
