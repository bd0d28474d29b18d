SELECT * FROM $technical_features WHERE COLUMNS(*) IS NOT NULL
