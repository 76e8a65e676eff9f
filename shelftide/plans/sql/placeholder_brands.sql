SELECT unnest(['', 'no brand', 'nobrand', 'none', 'null', 'n/a', '-', 'ไม่ระบุ', 'ไม่ระบุแบรนด์', 'ไม่มีแบรนด์'])
           AS word
