"""Definitions of the two campus registration feeds: third week and end of term.

The column names, types and order below follow the agreed file layouts. In column names, ``ttd``
means total to date and ``pnp`` means pass/no pass.
"""

from dataclasses import replace

from lakewarden.spec import CSV_SERDE, HEADER_PROPERTY, Column, Feed, TableSpec

YEAR = "year_registered"
TERM = "term_registered_code"
RECORD_TYPE = "record_type"
CAMPUS = "campus_registered_code"
PARTITION_COLUMNS = [YEAR, TERM, RECORD_TYPE, CAMPUS]

STUDENT_ID = "identification_number"
LEVEL = "student_level_code"
UNITS = "units_completed_ttd"
FEES = "professional_school_fee_amount"

# Campuses send ten zeros as a placeholder for a missing student ID.
IS_KNOWN_STUDENT = f"{STUDENT_ID} <> '0000000000'"
TERM_LABEL = f"concat({YEAR}, '-', {TERM})"
WITHDREW = "reg_status_prior_to_withdrawal IS NOT NULL"
THIRD_WEEK_LOAD = "units_attempted_graded_pnp_current_term"
END_OF_TERM_LOAD = "units_attempted_graded_current_term + units_attempted_curr_pnp"

# Ethnicity groups, in the order their flag columns appear in the file.
BROAD_GROUPS = "hispanic african amind asian pacific white".split()
DETAIL_GROUPS = """
    african_american african caribbean other_bl am_indian_ak_nat asian_indian east_indian_pak
    bangladeshi cambodian chinese filipino hmong indonesian japanese korean laotian malaysian
    pakistani sri_lankan taiwanese thai vietnamese other_asian cuban latin_amer mexican_chicano
    puerto_rican other_hisp_latino fijian guamanian hawaiian samoan tongan other_pac_island
    hawaiian_pac_isle white_european middleeastern north_african other_white other afghan armenian
    assyrian_chaldean azerbaijani bahraini circassian emirati georgian iranian iraqi israeli
    jordanian kurdish kuwaiti lebanese omani palestinian qatari saudi_arabian syrian turkish yemeni
    other_sw_asian algerian berber djiboutian egyptian libyan mauritanian moroccan somali sudanese
    tunisian other_n_african
""".split()
ETHNICITY_FLAGS = {
    "broad": {group: f"ethnic_ipeds_new_{group}_reg" for group in BROAD_GROUPS},
    "detail": {group: f"ethnic_uc_{group}_reg" for group in DETAIL_GROUPS},
}

_IDENTITY_COLUMNS = (
    Column("file_campus_registered_code", "varchar(2)"),
    Column("identification_number", "varchar(10)"),
    Column("file_year_registered", "tinyint"),
    Column("file_term_registered_code", "varchar(1)"),
    Column("name", "varchar(35)"),
    Column("social_security_number", "varchar(9)"),
    Column("date_of_birth", "varchar(6)"),
    Column("sex_code", "varchar(1)"),
    Column("ethnic_origin_code", "varchar(1)"),
    Column("home_location_code", "varchar(3)"),
    Column("citizenship_country_code", "varchar(3)"),
    Column("citizenship_status_code", "varchar(2)"),
    Column("registration_status_fees_code", "varchar(1)"),
    Column("registration_status_code", "varchar(1)"),
)
_STUDY_COLUMNS = (
    Column("college_code", "varchar(2)"),
    *(Column(f"college_code_{n}", "varchar(2)") for n in (1, 2, 3)),
    Column("major_code", "varchar(3)"),
    *(Column(f"major_code_{n}", "varchar(3)") for n in (1, 2, 3)),
    Column("special_program_code", "varchar(6)"),
    Column("class_year_code", "varchar(1)"),
    Column("units_completed_ttd", "decimal(4,1)"),
)
_DEGREE_COLUMNS = (
    *(Column(f"degree_program_code_{n}", "varchar(2)") for n in (1, 2, 3)),
    Column("student_level_code", "varchar(1)"),
    Column("semester_quarter_code", "varchar(1)"),
    Column("disability_code", "varchar(1)"),
    Column("professional_school_fee_amount", "int"),
    *(
        Column(f"units_credited_by_exam_{exam}", "decimal(4,1)")
        for exam in ("ap", "ib", "uc")
    ),
    Column("units_credited_from_ccc", "decimal(4,1)"),
    Column("units_credited_from_other_non_uc", "decimal(4,1)"),
    Column("non_degree_units_attempted_curr", "decimal(3,1)"),
)
_DEMOGRAPHIC_COLUMNS = (
    Column("in_absentia_status_code", "varchar(1)"),
    *(
        Column(flag, "varchar(1)")
        for flags in ETHNICITY_FLAGS.values()
        for flag in flags.values()
    ),
    Column("gender_identification", "varchar(2)"),
    Column("gender_at_birth", "varchar(1)"),
    Column("sexual_orientation", "varchar(2)"),
    Column("sexual_orientation_please_specify", "varchar(250)"),
)
_THIRD_WEEK_COLUMNS = (
    *_IDENTITY_COLUMNS,
    *_STUDY_COLUMNS,
    Column("units_attempted_graded_pnp_current_term", "decimal(3,1)"),
    Column("units_attempted_ttd_graded_uc", "decimal(4,1)"),
    Column("grade_points_ttd_uc", "decimal(4,1)"),
    Column("units_passed_ttd_graded_uc", "decimal(4,1)"),
    Column("units_incomplete_ttd_uc", "decimal(3,1)"),
    Column("units_attempted_lower_division", "decimal(3,1)"),
    Column("units_attempted_upper_division", "decimal(3,1)"),
    Column("units_attempted_graduate", "decimal(3,1)"),
    Column("part_time_code", "varchar(1)"),
    Column("qtrs_reg_since_adv_to_candidacy", "tinyint"),
    *_DEGREE_COLUMNS,
    Column("units_passed_ttd_pnp_uc", "decimal(4,1)"),
    *_DEMOGRAPHIC_COLUMNS,
)
_END_OF_TERM_COLUMNS = (
    *_IDENTITY_COLUMNS,
    Column("reg_status_prior_to_withdrawal", "varchar(1)"),
    *_STUDY_COLUMNS,
    Column("units_attempted_graded_current_term", "decimal(3,1)"),
    Column("grade_points_curr_term", "decimal(4,1)"),
    Column("units_passed_curr_term_graded", "decimal(3,1)"),
    Column("units_attempted_curr_pnp", "decimal(3,1)"),
    Column("units_passed_curr_pnp", "decimal(3,1)"),
    Column("units_attempted_ttd_graded_uc", "decimal(4,1)"),
    Column("grade_points_ttd_uc", "decimal(4,1)"),
    Column("units_passed_ttd_graded_uc", "decimal(4,1)"),
    Column("units_attempted_ttd_pnp_uc", "decimal(4,1)"),
    Column("units_passed_ttd_pnp_uc", "decimal(4,1)"),
    Column("units_incomplete_ttd_uc", "decimal(3,1)"),
    *_DEGREE_COLUMNS,
    *_DEMOGRAPHIC_COLUMNS,
)

# Partition values inside a file are kept, renamed to avoid colliding with the partition columns.
_FILE_RENAMES = {
    "campus_code": "file_campus_registered_code",
    "file_year": "file_year_registered",
    "term_code": "file_term_registered_code",
}


def _build_feed(
    record_type: str, columns: tuple[Column, ...], renames: dict[str, str]
) -> Feed:
    table_name = f"reg_{record_type.lower()}"
    partition_keys = tuple(Column(key) for key in PARTITION_COLUMNS)
    typed_to_raw = {typed: raw for raw, typed in renames.items()}
    raw_fields = [
        "record_type_code",
        *(typed_to_raw.get(column.name, column.name) for column in columns),
    ]
    return Feed(
        name=record_type,
        file_pattern=table_name + r"_([0-9]{4})_([0-9])_([0-9]{2})_v[0-9]+\.txt",
        partition_values={
            YEAR: "$1",
            TERM: "$2",
            RECORD_TYPE: record_type,
            CAMPUS: "$3",
        },
        raw=TableSpec(
            f"{table_name}_raw",
            tuple(map(Column, raw_fields)),
            partition_keys,
            serde_properties={"field.delim": "|"},
        ),
        typed=TableSpec(
            table_name,
            columns,
            partition_keys,
            stored_as="parquet",
            properties={"parquet.compress": "SNAPPY"},
        ),
        renames=renames,
    )


THIRD_WEEK = _build_feed(
    "3WK",
    _THIRD_WEEK_COLUMNS,
    {**_FILE_RENAMES, "part_time_code_student": "part_time_code"},
)
END_OF_TERM = _build_feed("EOT", _END_OF_TERM_COLUMNS, _FILE_RENAMES)
FEEDS = (THIRD_WEEK, END_OF_TERM)


def _to_csv_feed(feed: Feed) -> Feed:
    """Return a variant of the feed for quoted CSV files with a header row."""
    raw_spec = replace(
        feed.raw,
        serde=CSV_SERDE,
        serde_properties={"separatorChar": ",", "quoteChar": '"', "escapeChar": '"'},
        properties={HEADER_PROPERTY: "1"},
    )
    return replace(
        feed, file_pattern=feed.file_pattern.removesuffix("txt") + "csv", raw=raw_spec
    )


CSV_FEEDS = tuple(map(_to_csv_feed, FEEDS))
THIRD_WEEK_CSV = CSV_FEEDS[0]
