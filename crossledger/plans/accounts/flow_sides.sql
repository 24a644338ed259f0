-- Both sides of each flow: the panel indicator that holds it, and the measure that it adds to.
SELECT * FROM (VALUES
    ('compensation', 'paid', NULL, 'InvPaid', -1),
    ('compensation', 'rec', NULL, 'InvRec', -1),
    ('primary_income', 'paid', 'BM.GSR.FCTY.CD', 'InvPaid', 1),
    ('primary_income', 'rec', 'BX.GSR.FCTY.CD', 'InvRec', 1),
    ('remittances', 'paid', 'BM.TRF.PWKR.CD.DT', 'RemPaid', 1),
    ('remittances', 'rec', 'BX.TRF.PWKR.CD.DT', 'RemRec', 1),
    ('aid', 'paid', 'DC.ODA.TOTL.CD', 'AidPaid', 1),
    ('aid', 'rec', 'DT.ODA.ODAT.CD', 'AidRec', 1)
) AS sides (flow, side, indicator, measure, sign)
