-- Every spelling in either party table with its cleaned form.
SELECT party_name,
       coalesce(array_to_string([
           coalesce(MAP {
               'apartment': 'apt', 'apartments': 'apt', 'company': 'co', 'furniture': 'fur', 'credit': 'cr',
               'management': 'mgt', 'financial': 'fin', 'service': 'svc', 'services': 'svc', 'acceptance': 'acc',
               'corporation': 'corp', 'property': 'prop', 'properties': 'prop', 'recovery': 'rec',
               'holdings': 'hld', 'bonding': 'bnd', 'collection': 'col', 'rental': 'rtl', 'rentals': 'rtl',
               'homes': 'hms', 'group': 'grp', 'realty': 'rlt', 'bank': 'bk', 'capital': 'cap', 'place': 'pl',
               'manor': 'mn', 'insurance': 'ins', 'acquisitions': 'acq', 'union': 'un'
           }[token], token)
           FOR token IN string_split(lower(regexp_replace(bare, '[\t-\r\x{85}\pZ]+', ' ', 'g')), ' ')
           IF token NOT IN ('llc', 'inc', 'pllc')
       ], ' '), '') AS clean_name
FROM (
    SELECT party_name, regexp_replace(party_name, '[!-@\[-`{}~]', '', 'g') AS bare
    FROM (SELECT party_name FROM party_counts UNION SELECT party_name FROM parties)
    WHERE party_name IS NOT NULL
)
