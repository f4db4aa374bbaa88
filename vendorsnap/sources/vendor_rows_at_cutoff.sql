-- Distinct delivery rows of the three listed vendors at one cutoff.
-- :cutoff_key is the cutoff as an integer yyyymmdd, bound as a parameter.
SELECT cutoff, 'TechTrendMetaverse' AS vendor, * EXCEPT (cutoff)
FROM vendor_rows_at(:cutoff_key, 'TechTrendMetaverse')
UNION
SELECT cutoff, 'TechTrendLithiumBatteries' AS vendor, * EXCEPT (cutoff)
FROM vendor_rows_at(:cutoff_key, 'TechTrendLithiumBatteries')
UNION
SELECT cutoff, 'TechTrendEnergyPatent' AS vendor, * EXCEPT (cutoff)
FROM vendor_rows_at(:cutoff_key, 'TechTrendEnergyPatent')
