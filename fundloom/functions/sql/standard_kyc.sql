-- The standard KYC status.
coalesce([status FOR status IN ['Pending', 'Approved', 'Verified', 'Rejected', 'Registered', 'Disabled']
    IF lower(status) = lower(trimmed($text))][1], 'Unknown')
