SELECT *, uuid = received_uuid AS is_intact
FROM (SELECT message_id, uuid AS received_uuid,
             [concat_ws('-', h[1:8], h[9:12], '5' || h[14:16],
                        '89ab'[('0x' || h[17])::INT % 4 + 1] || h[18:20], h[21:32])
              FOR h IN [sha1(unhex('6ba7b8109dad11d180b400c04fd430c8')
                             || encode(workspace || '-' || sku || '-' || event_start))]][1] AS uuid
      FROM billing_ledger)
