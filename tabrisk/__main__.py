from tabrisk.cli import main

raise SystemExit(main())
