-- The rule file's text after a trip through CSV, in which empty text reads as null.
SELECT nullif(COLUMNS(*), '') FROM imported_rules
