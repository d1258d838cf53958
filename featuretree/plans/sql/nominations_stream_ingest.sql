SELECT DISTINCT * FROM nominations
