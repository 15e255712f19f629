-- Each chosen file with its records, its normalised header names and the required ones.
WITH cleaned AS (
    SELECT *,
           [
               regexp_replace(replace(name, chr(65279), ''), '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')
               FOR name IN coalesce(records[1], [])
           ] AS given
    FROM {{sources/csv_records}}
)
SELECT file_path, file_name, records,
       [
           if(name = 'LoyaltyProgramID' AND NOT list_contains(given, 'LoyalityProgramID'), 'LoyalityProgramID', name)
           FOR name IN given
       ] AS names,
       [
           'OrderDate', 'OrderID', 'StoreID', 'CustomerID', 'ProductID', 'Quantity', 'OrderAmount',
           'DiscountAmount', 'ShippingCost', 'TotalAmount', 'StoreName', 'StoreType',
           'StoreOpeningDate', 'StoreAddress', 'StoreCity', 'StoreState', 'StoreZipCode',
           'StoreCountry', 'StoreRegion', 'StoreManagerName', 'FirstName', 'LastName', 'Gender',
           'DOB', 'Email', 'CustomerAddress', 'CustomerCity', 'CustomerState', 'CustomerZipCode',
           'CustomerCountry', 'LoyalityProgramID', 'ProductName', 'Category', 'Brand', 'UnitPrice',
           'ProgramName', 'TierLevel', 'PointsMultiplier', 'AnnualFee'
       ] AS required
FROM cleaned
