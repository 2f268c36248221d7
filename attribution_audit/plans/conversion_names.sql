-- The events that partners are paid for, with their column labels.
SELECT * FROM (
    VALUES ('ftd1', 'ftd1'), ('ftd2', 'ftd2'), ('std1', 'std1'), ('dep300', 'dep300'),
        ('conversionStep_[registration]_success', 'reg')
) AS names (event_name, label)
