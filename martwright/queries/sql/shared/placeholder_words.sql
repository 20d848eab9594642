SELECT unnest(['NULL', 'null', 'N/A', 'na', 'none', 'None', 'unknown', 'UNKNOWN', 'undefined', '-']) AS word
