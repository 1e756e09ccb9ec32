-- One schema-mapping event per health_survey row and renamed column.
SELECT 'health_survey' AS source_dataset, source_column, row_index, value AS original_value, value AS transformed_value,
       'SCHEMA_MAPPING' AS transformation_type
FROM (
    SELECT row_index, 'nation' AS source_column, nation AS value FROM health_survey
    UNION ALL SELECT row_index, 'year_text', year_text FROM health_survey
    UNION ALL SELECT row_index, 'life_expectancy_text', life_expectancy_text FROM health_survey
)
